-- Street lines split into street and apartment or suite parts.
SELECT id,
       CASE WHEN street IS NULL THEN NULL
            WHEN (contains(street, 'Apt') OR contains(street, 'Suite')) AND len(string_split(street, ' ')) >= 2 THEN array_to_string(list_slice(string_split(street, ' '), 1, len(string_split(street, ' ')) - 2), ' ')
            ELSE street END AS address1,
       CASE WHEN street IS NULL THEN NULL
            WHEN (contains(street, 'Apt') OR contains(street, 'Suite')) AND len(string_split(street, ' ')) >= 2 THEN array_to_string(list_slice(string_split(street, ' '), len(string_split(street, ' ')) - 1, len(string_split(street, ' '))), ' ')
            ELSE '' END AS address2
FROM addresses
