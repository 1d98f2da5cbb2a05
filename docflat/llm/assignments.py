"""Name-literal pairs in source code and configuration, whatever the language.

A line that holds an assignment is cut into names, literals and operators, together with the lines on
which its value goes on.  ``=``, ``:``, ``:=`` and ``=>`` assign, and the value may be a literal, several
joined ones, a call, an alternative (``x or "..."``) or another name.  Constants are followed from name to
name until nothing changes.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

_OPERATOR = re.compile(r"[=:]")
_TOKEN = re.compile(r"""
    (?P<string>[A-Za-z]{0,2}(?:\"\"\"(?P<s1>(?s:.*?))\"\"\" | '''(?P<s2>(?s:.*?))'''
        | "(?P<s3>(?:[^"\\\n]|\\.)*+)" | (?<![&<])'(?P<s4>(?:[^'\\\n]|\\.)*+)' | `(?P<s5>[^`]*+)`))
  | (?P<name>[A-Za-z_$][\w$-]*+(?:(?:\.|::|->)[A-Za-z_$][\w$-]*+)*+)
  | (?P<skip>[ \t\r\f\v]++ | \\\n)
  | (?P<line>\n)
  | (?P<mark>===?|!==?|[<>]=|:=|=>|\|\||\?\?|(?s:.))
""", re.VERBOSE | re.ASCII)
#: A value without quotes, as in configuration files.
_BARE = re.compile(r"[^\s\"'`,;(){}\[\]]++")
#: Groups of a string that hold what stands between its quotes.
_CONTENTS = ("s1", "s2", "s3", "s4", "s5")
_GOES_ON = re.compile(r"\s*+(?:\+|\|\||\?\?)")
_ASSIGNS = {"=", ":", ":=", "=>"}
_OPEN, _CLOSE = set("([{"), set(")]}")
#: Between a literal and another that continues or replaces it.
_JOINS, _OTHERWISE = {"+", "."}, {"||", "??", "or", "else", "?", ":"}
#: Calls that look up their first argument; only what follows can be a value.
_LOOKUP = re.compile(r"(?:get\w*|env\w*|fetch|lookup|setdefault|property)$", re.IGNORECASE)


class Token(NamedTuple):
    kind: str
    text: str
    start: int
    end: int


class Literal(NamedTuple):
    """A value, where it stands, and the names that it is assigned to."""
    names: tuple[str, ...]
    text: str
    start: int
    end: int
    quoted: bool


def _statements(text: str) -> Iterator[list[Token]]:
    """The tokens of every line with an assignment, and of the lines on which it goes on."""
    at = 0
    while found := _OPERATOR.search(text, at):
        at = max(at, text.rfind("\n", at, found.start()) + 1)
        tokens: list[Token] = []
        depth = 0
        while at < len(text):
            match = _TOKEN.match(text, at)
            kind, at = match.lastgroup, match.end()
            if kind == "line":
                last = tokens[-1].text if tokens else ""
                if depth <= 0 and last not in _JOINS | _ASSIGNS and not _GOES_ON.match(text, at):
                    break
            elif kind != "skip":
                if kind == "string":
                    inner = next(group for group in _CONTENTS if match[group] is not None)
                    tokens.append(Token(kind, match[inner], *match.span(inner)))
                else:
                    tokens.append(Token(kind, match[kind], *match.span()))
                    depth += (match[kind] in _OPEN) - (match[kind] in _CLOSE)
        yield tokens


def _targets(tokens: list[Token], at: int) -> list[str]:
    """Names left of the assignment at ``at``: the last one, and one before a type or label and a colon."""
    at -= 1
    while at >= 0 and tokens[at].text == "]":
        at -= 1
    if at < 0 or tokens[at].kind == "mark":
        return []
    names = [tokens[at].text]
    while at > 0 and (tokens[at].kind != "mark" or tokens[at].text in "&*<>[]|?'"):
        at -= 1
    if tokens[at].text == ":" and at and tokens[at - 1].kind != "mark":
        names.append(tokens[at - 1].text)
    return names


def _values(text: str, tokens: list[Token], at: int) -> Iterator[tuple[str, int, int, bool] | str]:
    """What is assigned from token ``at`` on: literals, and names of other constants."""
    while at < len(tokens) and tokens[at].text == "(":
        at += 1
    if at == len(tokens):
        return
    first = tokens[at]
    after = tokens[at + 1].text if at + 1 < len(tokens) else ""
    if first.kind == "string":
        parts, end = [first.text], first.end
        at += 1
        while at < len(tokens):
            step = at + (tokens[at].text in _JOINS and tokens[at].kind == "mark")
            if step == len(tokens) or tokens[step].kind != "string":
                break
            parts.append(tokens[step].text)
            end, at = tokens[step].end, step + 1
        yield "".join(parts), first.start, end, True
    elif first.kind == "name" and after == "(":
        depth, skipped, at = 0, bool(_LOOKUP.search(first.text)), at + 1
        while at < len(tokens):
            token = tokens[at]
            depth += (token.text in _OPEN) - (token.text in _CLOSE)
            if depth <= 0:
                break
            if token.kind == "string" and not skipped:
                yield token.text, token.start, token.end, True
            skipped &= token.kind != "string"
            at += 1
        at += 1
    elif first.kind == "name" and after in _ASSIGNS:
        return  # a type or label: the assignment that follows has the value
    else:
        bare = _BARE.match(text, first.start)
        if first.kind == "name" and (not bare or bare.end() <= first.end or after in _OTHERWISE | {"if"}):
            yield first.text
            yield first.text, first.start, first.end, False
            at += 1
            if at < len(tokens) and tokens[at].text == "[":
                while at < len(tokens) and tokens[at].text != "]":
                    at += 1
                at += 1
        elif bare:
            yield bare[0], *bare.span(), False
            return
    if at < len(tokens) and tokens[at].text == "if":
        while at < len(tokens) and tokens[at].text != "else":
            at += 1
    if at < len(tokens) and tokens[at].text in _OTHERWISE:
        yield from _values(text, tokens, at + 1)


def assigned_literals(text: str, score: Callable[[str], int]) -> Iterator[tuple[Literal, int]]:
    """All literals that are assigned to a name, each with the best score of the names that it reaches."""
    literals: list[Literal] = []
    used_by = defaultdict(list)  # name → names of constants that it takes its value from
    for tokens in _statements(text):
        for at, token in enumerate(tokens):
            if token.kind == "mark" and token.text in _ASSIGNS and (names := _targets(tokens, at)):
                for value in _values(text, tokens, at + 1):
                    if isinstance(value, str):
                        for name in names:
                            used_by[name].append(value)
                    else:
                        literals.append(Literal(tuple(names), *value))
    scores: dict[str, int] = {}
    names = {name for literal in literals for name in literal.names} | set(used_by)
    # The highest scores spread first, so that every name is passed once.
    waiting = sorted((score(name), name) for name in names)
    while waiting:
        best, name = waiting.pop()
        if best and name not in scores:
            scores[name] = best
            waiting.extend((best, other) for other in used_by[name] if other not in scores)
    for literal in literals:
        if best := max(scores.get(name, 0) for name in literal.names):
            yield literal, best
