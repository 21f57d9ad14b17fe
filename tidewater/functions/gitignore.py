"""Gitignore ("gitwildmatch") patterns translated to Java regular expressions.

Spark's ``rlike`` runs Java regexes inside the JVM, so each ignore pattern is
translated once, on the small table of ignore files, and matched against paths
without Python in the hot path.

The translation follows the rules that git documents for ignore files, applied
to a path relative to the repository root:

- a leading ``!`` negates (re-includes); ``#`` starts a comment; ``/`` alone and
  blank lines are no patterns;
- a pattern without an inner slash matches at any depth (``**/`` is prepended);
  a leading slash anchors it at the root; a pattern with an inner slash is
  anchored at the root;
- a trailing slash matches only directories, so it matches the paths below
  them (``dir/`` becomes ``dir/**``); a pattern without a trailing slash also
  matches everything below a matching directory;
- ``**`` as a whole segment matches any number of segments, ``*`` any run of
  characters other than ``/``, ``?`` one such character, ``[...]`` a class
  (``!`` or ``^`` negates it), and a backslash escapes the next character.

Matching is case-sensitive. The regexes use the ``(?d)`` flag so that, only a line feed counts as a line terminator.
"""

from __future__ import annotations

import re

from tidewater.workspace import ship_with_udfs

ship_with_udfs(__name__)

# Path prefixes removed from a file name before matching, in this order of preference.
NORMALIZE_PREFIX_REGEX = r"^(?:/|\./)"

# Extension patterns every review skips in addition to a repository's own rules.
BUILTIN_PATTERNS = ("*.lock", "*.png", "*.jpg", "*.jpeg", "*.zip", "*.pdf")


class InvalidPattern(ValueError):
    """A pattern that the gitwildmatch rules cannot turn into a regex."""


# The parts of a glob, tried in this order at each place.
_PARTS = re.compile(
    r"""(?P<folders>(?:^|(?<=/))(?:\*\*/)+)      # any number of folders
      | (?P<inside>(?:^|(?<=/))\*\*$)            # everything below
      | (?P<name>(?:^|(?<=/))\*(?=/|$))          # any one name
      | (?P<run>\*+)
      | (?P<one>\?)
      | \[(?P<not>[!^]?)(?P<set>\]?(?:\[:[a-z]+:\]|[^\]])*)\]
      | \\(?P<escaped>.)
      | (?P<dangling>\\$)
      | (?P<plain>.)""",
    re.VERBOSE | re.DOTALL,
)
# Named sets of characters and the Java classes of the same ASCII characters.
_NAMED = {n.lower(): f"\\p{{{n}}}" for n in ("Alnum", "Alpha", "Blank", "Cntrl", "Digit", "Graph", "Lower", "Print", "Punct", "Space", "Upper", "XDigit")}
_FIXED = {"folders": "(?:.*/)?", "inside": ".+", "name": "[^/]+", "run": "[^/]*", "one": "[^/]"}


def _literal(text: str) -> str:
    """``text`` as a Java regex that matches just it, inside a character class or outside."""
    return "".join(c if c.isascii() and c.isalnum() else f"\\x{{{ord(c):X}}}" for c in text)


def _set(members: str) -> str:
    """The inside of a character class: single characters, ranges such as ``a-z``, and named sets such as ``[:alpha:]``."""
    parts = re.findall(r"\[:([a-z]+):\]|(.)-(.)|(.)", members, re.DOTALL)
    if any(low > high for _, low, high, _ in parts):
        raise InvalidPattern(f"range with its ends swapped in [{members}]")
    if any(name and name not in _NAMED for name, *_ in parts):
        raise InvalidPattern(f"unknown set in [{members}]")
    return "".join(_NAMED[name] if name else _literal(c) if c else f"{_literal(low)}-{_literal(high)}" for name, low, high, c in parts)


def _part(found: re.Match) -> str:
    kind = found.lastgroup
    if kind == "dangling":
        raise InvalidPattern("nothing after the last backslash")
    if kind == "set":
        members = _set(found["set"])  # none of them ever matches a slash
        return f"[^/{members}]" if found["not"] else f"[{members}&&[^/]]"
    return _FIXED.get(kind) or _literal(found[kind])


def pattern_regex(pattern: str) -> tuple[str, bool] | None:
    """``(regex, negated)`` for one stripped ignore-file line, or None when it is no pattern.

    Raises ``InvalidPattern`` for a line that names nothing, such as ``!`` alone.
    """
    if not pattern or pattern[0] == "#" or pattern == "/":
        return None
    negated = pattern[0] == "!"
    glob = pattern[1:] if negated else pattern
    folder_only = glob.endswith("/")
    glob = glob.removesuffix("/")
    anywhere = "/" not in glob
    glob = glob.removeprefix("/")
    if not glob:
        raise InvalidPattern(f"no name in {pattern!r}")
    below = "/.*" if folder_only else "" if glob.endswith("/**") or glob == "**" else "(?:/.*)?"
    return f"(?d)^{'(?:.*/)?' if anywhere else ''}{_PARTS.sub(_part, glob)}{below}$", negated


def clean_line(line: str | None) -> str | None:
    """An ignore-file line as a pattern: stripped, or None when blank or a comment."""
    if line is None:
        return None
    text = line.strip()
    if not text or text.startswith("#"):
        return None
    return text


def safe_pattern_regex(pattern: str | None) -> str | None:
    """The regex of ``pattern`` (negation mark dropped), or None when it is no valid pattern."""
    if pattern is None:
        return None
    try:
        got = pattern_regex(pattern)
    except InvalidPattern:
        return None
    return None if got is None else got[0]
