"""Restriction levels for licenses and SPDX expressions such as `MIT OR (GPL-2.0 WITH x)`."""

from __future__ import annotations

import re
from collections.abc import Iterator

PUBLIC_DOMAIN = 0.0
PERMISSIVE = 0.2
WEAK_COPYLEFT = 0.4
UNKNOWN = 0.5
COPYLEFT = 0.6
NON_COMMERCIAL = 0.8
PROPRIETARY = 1.0

# SPDX license families (identifiers without versions), grouped by restriction level.
_LICENSE_FAMILIES = {
    PUBLIC_DOMAIN: "0bsd cc0 mit-0 pddl public-domain unlicense wtfpl",
    PERMISSIVE: "apache artistic bsd bsl cc-by isc mit ncsa odc-by psf python zlib",
    WEAK_COPYLEFT: "cddl epl lgpl mpl ofl",
    COPYLEFT: "agpl cc-by-sa eupl gfdl gpl odbl osl sspl",
    NON_COMMERCIAL: "busl cc-by-nc cc-by-nd",
    PROPRIETARY: "reserved",
}
_RESTRICTION_LEVELS = {
    name: level for level, names in _LICENSE_FAMILIES.items() for name in names.split()
}
_FAMILY_PATTERN = re.compile(
    f"({'|'.join(sorted(_RESTRICTION_LEVELS, key=len, reverse=True))})(?:[-+]|$)"
)
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN_PATTERN = re.compile(r"[ \t]*([()]|[a-z0-9]+(?:[-.:][a-z0-9]+)*\+?)")


def get_restriction_level(license_id: str) -> float:
    """From 0 (public domain) to 1 (all rights reserved), for a lower-case identifier."""
    match = _FAMILY_PATTERN.match(license_id)
    return _RESTRICTION_LEVELS[match[1]] if match else UNKNOWN


def evaluate_expression(text: str, start: int = 0) -> tuple[set[str], float] | None:
    """Return the licenses and restriction level of the lowercase SPDX expression at `start`.

    `or` takes the lower level, since the user may choose, and `and` takes the higher. A `with`
    exception downgrades copyleft to weak copyleft. Parsing stops at the end of the line or the
    first unexpected token. Returns None if the expression is malformed.
    """
    licenses, operands = set(), []
    try:
        for token in _to_postfix(text, start):
            if token not in _PRECEDENCE:
                operands.append(token)
                continue
            right, left = operands.pop(), operands.pop()
            if token != "with":
                levels = _resolve_operand(left, licenses), _resolve_operand(
                    right, licenses
                )
                operands.append(min(levels) if token == "or" else max(levels))
            elif isinstance(left, str) and isinstance(right, str):
                level = _resolve_operand(left, licenses)
                operands.append(WEAK_COPYLEFT if level == COPYLEFT else level)
            else:
                raise ValueError("An exception belongs to a single licence.")
    except ValueError:
        return None
    level = _resolve_operand(operands.pop(), licenses)
    return licenses, level


def _resolve_operand(operand: str | float, licenses: set[str]) -> float:
    """Return an operand's restriction level, adding the operand to `licenses` if it is a license id."""
    if isinstance(operand, float):
        return operand
    licenses.add(operand)
    return get_restriction_level(operand)


def _to_postfix(text: str, pos: int) -> Iterator[str]:
    """Yield the expression's tokens in postfix order, using Dijkstra's shunting-yard algorithm."""
    operators, depth, expects_operand = [], 0, True
    while match := _TOKEN_PATTERN.match(text, pos):
        token, pos = match[1], match.end()
        if expects_operand and token == "(":
            operators.append(token)
            depth += 1
        elif expects_operand and token != ")" and token not in _PRECEDENCE:
            yield token
            expects_operand = False
        elif not expects_operand and token in _PRECEDENCE:
            while operators and _PRECEDENCE.get(operators[-1], 0) >= _PRECEDENCE[token]:
                yield operators.pop()
            operators.append(token)
            expects_operand = True
        elif not expects_operand and token == ")" and depth:
            yield from iter(operators.pop, "(")
            depth -= 1
        else:
            break
    if expects_operand or depth:
        raise ValueError("The expression is incomplete.")
    yield from reversed(operators)
