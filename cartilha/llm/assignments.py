"""Parse assignments in source code and configuration text, with constant propagation.

A single lexer handles the syntax shared by common languages: ``name = value``, ``name := value``,
``"name": value``, ``name => value``, ``--name=value``, ``table["name"] = value`` and
``<name>value</name>``. A value is a concatenation of quoted strings, bare words and identifiers.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

_TARGET = re.compile(
    r"""
    (?<![\w.-]) [.-]*+ (?P<name> [A-Za-z_][\w.-]*+ ) ["']? \]?
    (?: [ \t]*+ : [ \t]*+ [A-Za-z_&][\w.\[\]|]*+ (?= [ \t]++ = ) )?    # a type annotation
    [ \t]*+ (?: := | => | =(?!=) | :(?=[\s"'`]) ) [ \t]*+
    | < (?P<element> [A-Za-z_][\w.:-]*+ ) > \s*+
    """,
    re.VERBOSE | re.ASCII,
)
_STRING = re.compile(
    r"""
    (?: \( \s*+ )? (?P<prefix> [rbufRBUF]{0,2} )
    (?: \"{3} (.*?) \"{3} | '{3} (.*?) '{3} | ` ([^`]*+) `
      | " ((?: [^"\\\n] | \\. )*+) " | ' ((?: [^'\\\n] | \\. )*+) ' )
    """,
    re.VERBOSE | re.DOTALL,
)
_NAME = re.compile(
    r"\$?([A-Za-z_]\w*+(?:\.[A-Za-z_]\w*+)*+)(?=[\s,;+|)}\]]|$)", re.ASCII
)
_BARE_WORD = re.compile(
    r"""
    (?: \$\{[\w.]++\} | [^\s"'`,;&<>(){}\[\]=] )++ ={0,2}+
    (?= [ \t]*+ (?: [\r\n,;&<\#"')}] | $ ) | [ \t]++ (?: - | \w++= ) )    # it ends the statement
    """,
    re.VERBOSE,
)
_CONCAT_OPERATOR = re.compile(r"""\s*+(?:\+|\.\.?|\|\|)\s*+|[ \t]*+(?=["'])""")
_PLACEHOLDER = re.compile(r"\$\{([\w.]+)\}|\$([A-Za-z_]\w*)")
_FORMAT_FIELD = re.compile(r"\{([\w.]+)\}")


@dataclass(eq=False)
class Assignment:
    """A name and its value, stored as an ordered list of literal spans and earlier assignments."""

    name: str
    quoted: bool = False
    pieces: list["tuple[int, int] | Assignment"] = field(
        default_factory=list, repr=False
    )

    @property
    def literals(self) -> list[tuple[int, int]]:
        """The ``(start, end)`` spans of the literals in the value."""
        return [piece for piece in self.pieces if isinstance(piece, tuple)]

    @property
    def sources(self) -> list["Assignment"]:
        """The earlier assignments that the value references."""
        return [piece for piece in self.pieces if isinstance(piece, Assignment)]

    def add_literal(self, start: int, end: int) -> None:
        """Append a literal span to the value, ignoring empty spans."""
        if start < end:
            self.pieces.append((start, end))

    def add_source(self, source: "Assignment") -> None:
        """Append a reference to an earlier assignment to the value."""
        self.pieces.append(source)
        self.quoted |= source.quoted


def parse_assignments(text: str) -> Iterator[Assignment]:
    """Yield assignments in source order, resolving each identifier to its latest prior assignment.

    Assignments inside strings, such as connection strings, are included. Non-constant values,
    such as function calls, are left empty.
    """
    constants: dict[str, Assignment] = {}
    if any(delimiter in text for delimiter in "=:<"):
        for target in _TARGET.finditer(text):
            assignment = Assignment(target["name"] or target["element"])
            position = target.end()
            while (end := _parse_term(assignment, text, position, constants)) and (
                concat_match := _CONCAT_OPERATOR.match(text, end)
            ):
                position = concat_match.end()
            constants[assignment.name] = assignment
            yield assignment


def _parse_term(
    assignment: Assignment,
    text: str,
    position: int,
    constants: Mapping[str, Assignment],
) -> int | None:
    """Append the term at ``position`` to the value. Return its end offset if more may follow."""
    if string := _STRING.match(text, position):
        pattern = _FORMAT_FIELD if "f" in string["prefix"].lower() else _PLACEHOLDER
        assignment.quoted = True
        _interpolate(
            assignment, text, string.span(string.lastindex), pattern, constants
        )
        return string.end()
    if name := _NAME.match(text, position):
        if name[1] in constants:
            assignment.add_source(constants[name[1]])
            return name.end()
    if word := _BARE_WORD.match(text, position):
        _interpolate(assignment, text, word.span(), _PLACEHOLDER, constants)
        return None
    return name.end() if name and text[name.end() : name.end() + 1] == " " else None


def _interpolate(
    assignment: Assignment,
    text: str,
    span: tuple[int, int],
    pattern: re.Pattern,
    constants: Mapping[str, Assignment],
) -> None:
    """Append a literal to the value, resolving its placeholders to earlier assignments."""
    start, end = span
    for placeholder in pattern.finditer(text, start, end):
        source = constants.get(placeholder[placeholder.lastindex])
        if source or placeholder[0].endswith("}"):
            assignment.add_literal(start, placeholder.start())
            start = placeholder.end()
        if source:
            assignment.add_source(source)
    assignment.add_literal(start, end)
