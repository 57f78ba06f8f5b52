"""Lexer that extracts constant assignments from source code and configuration.

The lexer is language-agnostic and recognizes the most common assignment syntaxes:

    name = "text"    name := 'text'    "name": "text"    name => "text"    NAME=text
    name: str = "a" + other    conf["name"] = other    name: ${other}    <name>text</name>

Constants are propagated: later references to a name resolve to the constant assigned to it.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

_NAME = r"[A-Za-z_][\w.-]*+"
_ASSIGNMENT_TARGET = re.compile(
    rf"""
      <(?P<tag>{_NAME})>[ \t]*+(?P<content>[^<>\s]++)[ \t]*+</(?P=tag)>
    | (?:name|key)="(?P<key>{_NAME})"[ ]++value=
    | (?<![\w.-])[.-]*+(?P<name>{_NAME})["']?\]?[ \t]*+
      (?: :[ \t]*+&?(?i:str|string|bytes)[ \t]*+=(?!=) | := | => | =(?!=) | :(?![:/]) )
    """,
    re.VERBOSE | re.ASCII,
)
_TERM = re.compile(
    r"""
    [ \t]*+
    (?: (?P<prefix>[bfru]{0,2})(?P<quote>["'`])
        (?P<quoted>(?:\\.|(?!(?P=quote))[^\\\n])*+)(?P=quote)
      | (?P<bare>(?:\$\{[\w.-]++\}|[^\s"'`,;&()\[\]{}<>])++)(?P<call>[(\[])? )
    (?P<plus>[ \t]*+\+)?
    """,
    re.VERBOSE | re.ASCII,
)
_INTERPOLATION = re.compile(rf"\$?\{{({_NAME})\}}|\$([A-Za-z_]\w*+)", re.ASCII)
# Cap folded values, since each `a = a + a` doubles the length. This is ample to classify a value.
_MAX_FOLDED_CHARS = 4_096


@dataclass(frozen=True, eq=False)
class Constant:
    """A literal located at `span`, or the result of constant folding over `parts`."""

    value: str
    quoted: bool
    span: tuple[int, int] | None = None
    parts: tuple["Constant", ...] = ()

    @classmethod
    def folded(cls, parts: list["Constant"]) -> "Constant":
        """Concatenate `parts` into a single constant."""
        if len(parts) == 1:
            return parts[0]
        value = "".join(part.value[:_MAX_FOLDED_CHARS] for part in parts)[
            :_MAX_FOLDED_CHARS
        ]
        return cls(value, any(part.quoted for part in parts), parts=tuple(parts))


def parse_assignments(text: str) -> Iterator[tuple[str, Constant]]:
    """Yield (name, constant) for each constant assignment in `text`, in source order."""
    symbols: dict[str, Constant] = {}
    skip_until = 0
    for target in _ASSIGNMENT_TARGET.finditer(text):
        # Only quoted values are rescanned, since they may contain nested assignments.
        if target.start() < skip_until:
            continue
        name = target["tag"] or target["key"] or target["name"]
        if target["tag"]:
            constant = _parse_literal(text, target.span("content"), True, symbols)
        else:
            constant, skip_until = _parse_expression(text, target.end(), symbols)
        if constant is None:
            symbols.pop(name, None)
        else:
            symbols[name] = constant
            yield name, constant


def collect_literal_spans(constants: list[Constant]) -> set[tuple[int, int]]:
    """Return the source spans of all literals that contribute to any of `constants`."""
    seen, stack = set(constants), list(constants)
    while stack:
        parts = set(stack.pop().parts) - seen
        seen |= parts
        stack += parts
    return {constant.span for constant in seen if constant.span}


def _parse_expression(
    text: str, pos: int, symbols: dict[str, Constant]
) -> tuple[Constant | None, int]:
    """Parse terms concatenated with `+`, starting at `pos`.

    Return the folded constant and the end offset of the last unquoted term. The constant is None
    if there are no terms or if any term is a call or subscript.
    """
    parts, bare_end = [], pos
    while term := _TERM.match(text, pos):
        pos = term.end()
        if term["quote"]:
            parts.append(_parse_literal(text, term.span("quoted"), True, symbols))
        elif term["call"]:
            return None, term.end("bare")
        else:
            bare_end = term.end("bare")
            parts.append(
                symbols.get(term["bare"])
                or _parse_literal(text, term.span("bare"), False, symbols)
            )
        if not term["plus"]:
            break
    return (Constant.folded(parts) if parts else None), bare_end


def _parse_literal(
    text: str, span: tuple[int, int], quoted: bool, symbols: dict[str, Constant]
) -> Constant:
    """Parse the literal at `span`, interpolating `${name}` or `{name}` from `symbols`."""
    (pos, end), parts = span, []
    for reference in _INTERPOLATION.finditer(text, pos, end):
        if constant := symbols.get(reference[1] or reference[2]):
            prefix = Constant(
                text[pos : reference.start()], quoted, (pos, reference.start())
            )
            parts += [prefix, constant]
            pos = reference.end()
    parts.append(Constant(text[pos:end], quoted, (pos, end)))
    return Constant.folded([part for part in parts if part.value])
