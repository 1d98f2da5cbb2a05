from docflat.sources.synthetic import generate_addresses, generate_people


def test_people_do_not_depend_on_partitioning(spark):
    a = generate_people(spark, 500, seed=7, num_partitions=1).collect()
    b = generate_people(spark, 500, seed=7, num_partitions=13).collect()
    assert a == b
    assert generate_people(spark, 500, seed=8).collect() != a
    assert all(r.middle_name is not None and r.suffix is not None for r in a)
    assert {r.middle_name == "" for r in a} == {True, False} and {r.suffix == "" for r in a} == {True, False}


def test_addresses_do_not_depend_on_partitioning(spark):
    a = generate_addresses(spark, 400, seed=3, num_partitions=2).collect()
    b = generate_addresses(spark, 400, seed=3, num_partitions=9).collect()
    assert a == b
    assert [r.id for r in a] == list(range(1, 401))
    assert all(len(r.zip_code) == 5 and len(r.zip_code_4) in (0, 4) for r in a)
    units = [r for r in a if r.address2]
    # 'Aptos' streets split too: the unit test is a case-sensitive substring match.
    assert units and all(r.address2.split(" ")[0] in ("Apt.", "Suite", "Aptos") for r in units)
