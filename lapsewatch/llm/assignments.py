"""Parse assignments in source code and configuration, and track data flow from literals to sensitive names."""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

# Weights indicating how strongly a word in a name suggests that the value is a credential.
SENSITIVE_WORDS = {
    "password": 1.0,
    "passwd": 1.0,
    "passphrase": 1.0,
    "secret": 1.0,
    "apikey": 1.0,
    "accesskey": 1.0,
    "privatekey": 1.0,
    "signingkey": 1.0,
    "encryptionkey": 1.0,
    "token": 0.9,
    "credential": 0.9,
    "credentials": 0.9,
    "authorization": 0.8,
    "pwd": 0.7,
    "pass": 0.6,
    "auth": 0.6,
}
# Name suffixes that indicate credential metadata rather than the credential itself.
METADATA_WORDS = frozenset(
    "count dir endpoint env field file id label length name path prompt size type url".split()
)
# Functions that take a config key as the first argument and its value or default as the second.
CONFIG_FUNCTIONS = (
    "define",
    "get",
    "getenv",
    "getProperty",
    "put",
    "set",
    "setdefault",
    "setenv",
    "setProperty",
)
MIN_SECRET_CHARS = 6

_SECRET_HINT = re.compile("pass|pwd|secret|key|token|credential|auth|://")
_IN_CONFIG_CALL = "|".join(rf"(?<=\b{name}\()" for name in CONFIG_FUNCTIONS)
_PLACEHOLDER = re.compile(
    r"<.*>|\{\{.*\}\}|your[\W_].*|change.?me|example|redacted|required|undefined", re.I
)
_TARGET = re.compile(
    rf"""<(?P<element>[\w.-]++)>(?P<content>[^<\n]++)</
    | ://[^\s:/@]*+:(?P<login>[^\s/?\#@"',]++)@
    | (?=["'])(?:{_IN_CONFIG_CALL})["'](?P<argument>[\w.-]++)["'],\s*+
    | \.(?:set|with)_?(?P<setter>\w++)\(
    | (?<!\S)(?:(?:\#define|ENV|setenv)[ \t]++|--)(?P<directive>[\w.-]++)[ \t]++(?![-=:])
    | (?:name|key)=["'](?P<attribute>[\w.-]++)["']\s++value=
    | (?<![\w.-])(?P<name>[\w.-]++)["']?\]?
      (?:[ \t]*+:[ \t]*+&?(?:[sS]tr(?:ing)?|bytes|Final)(?=[ \t]*+=))?
      (?P<operator>[ \t]*+(?::=|=>|\+=|=(?!=)|:(?![:/]))[ \t]*+)""",
    re.VERBOSE,
)
_NAME_GROUPS = ("name", "element", "attribute", "argument", "setter", "directive")
# These patterns extend past the value, so the match already captures it.
_VALUE_GROUPS = ("content", "login")
_OPERAND = re.compile(
    r"""(?:\(\s*+)?[bfru]{0,2}(?P<quote>(?P<multiline>\"\"\"|'''|`)|["'])
      (?P<string>(?:\\.|(?!(?P=quote))(?(multiline)[^\\]|[^\\\n]))*+)(?P=quote)
    | (?P<bare>(?:\$\{\w++\}|[^\s"'`,;&(){}\[\]<>])++)(?P<call>[(\[])?""",
    re.VERBOSE | re.DOTALL,
)
_CONCAT_OPERATOR = re.compile(r"""\s*+\+\s*+|[ \t]++\.[ \t]++|[ \t]++(?=["'])""")
_LINE_END = re.compile(r"[ \t\r]*+(?:$|#)", re.MULTILINE)
_REFERENCE = re.compile(r"\$?\{([\w.]++)\}|\$([A-Za-z_]\w*+)")
_IDENTIFIER = re.compile(r"[A-Za-z_][A-Za-z_.]*")


@dataclass
class Assignment:
    """An assignment target with the literal spans and earlier assignments that make up its value.

    Constant folding tracks only what scoring needs, so chained concatenations cannot cause unbounded growth.
    """

    name: str
    literals: list[tuple[int, int]] = field(default_factory=list)
    uses: list["Assignment"] = field(default_factory=list)
    length: int = 0
    alphabet: set[str] = field(default_factory=set)
    verdict: tuple[float, str] = (0.0, "")

    def add_literal(self, text: str, start: int, end: int) -> None:
        if start < end and not _PLACEHOLDER.fullmatch(text, start, end):
            self.literals.append((start, end))
            self._fold(end - start, set(text[start:end]))

    def add_constant(self, constant: "Assignment") -> None:
        self.uses.append(constant)
        self._fold(constant.length, constant.alphabet)

    def _fold(self, length: int, alphabet: set[str]) -> None:
        self.length = min(self.length + length, MIN_SECRET_CHARS)
        self.alphabet |= alphabet


def score_name_sensitivity(name: str) -> float:
    """Return a sensitivity score from 0 to 1 for a name in snake, kebab, dotted or camel case."""
    words = [word.lower() for word in re.findall(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+", name)]
    if not words or words[-1] in METADATA_WORDS:
        return 0.0
    return max(
        SENSITIVE_WORDS.get(word, 0.0)
        for word in [*words, *map(str.__add__, words, words[1:])]
    )


def parse_assignments(
    text: str, position: int, end: int, constants: dict[str, Assignment]
) -> Iterator[Assignment]:
    """Yield the assignments in a text span in order, resolving each reference to its most recent assignment.

    In addition to assignment operators, this recognizes XML elements and attributes, setters, ``CONFIG_FUNCTIONS``,
    directives such as ``#define``, long command-line options, and URL credentials (reported as ``password``). Values
    such as connection strings and URL query strings may contain nested assignments.
    """
    while target := _TARGET.search(text, position, end):
        assignment = Assignment(
            next(filter(None, target.group(*_NAME_GROUPS)), "password")
        )
        operands = (
            []
            if target.lastgroup in _VALUE_GROUPS
            else list(_iter_operands(text, target.end(), end))
        )
        _add_value(assignment, target, operands, constants)
        constants[assignment.name] = assignment
        yield assignment
        for operand in operands:
            if operand["quote"]:
                yield from parse_assignments(text, *operand.span("string"), constants)
            else:
                for span in _iter_url_spans(text, *operand.span("bare")):
                    yield from parse_assignments(text, *span, constants)
        position = [target, *operands][-1].end()


def find_sensitive_literals(text: str) -> list[tuple[int, int, float, str]]:
    """Return (start, end, score, target name) for each literal that flows into a sensitive name.

    The score is the name's weight, scaled down for constants with fewer than eight distinct characters.
    """
    if not _SECRET_HINT.search(text.lower()):
        return []
    findings = {}
    for assignment in reversed(list(parse_assignments(text, 0, len(text), {}))):
        char_diversity = (
            min(len(assignment.alphabet) / 8, 1.0)
            if assignment.length == MIN_SECRET_CHARS
            else 0.0
        )
        verdict = max(
            assignment.verdict,
            (score_name_sensitivity(assignment.name) * char_diversity, assignment.name),
        )
        for dependency in assignment.uses:
            dependency.verdict = max(dependency.verdict, verdict)
        for span in assignment.literals:
            findings[span] = max(findings.get(span, verdict), verdict)
    return [(*span, *verdict) for span, verdict in findings.items() if verdict[0]]


def _iter_operands(text: str, position: int, end: int) -> Iterator[re.Match]:
    """Yield a value's quoted strings and unquoted tokens, concatenated with ``+``, ``.`` or implicitly."""
    while operand := _OPERAND.match(text, position, end):
        yield operand
        if not (concat_match := _CONCAT_OPERATOR.match(text, operand.end(), end)):
            return
        position = concat_match.end()


def _iter_url_spans(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Yield any URL address and query spans of an unquoted value, using the last of each to limit recursion depth."""
    query_start = text.rfind("?", start, end)
    address_end = end if query_start < 0 else query_start
    if (address_start := text.rfind("://", start, address_end)) >= 0:
        yield address_start, address_end
    if query_start >= 0:
        yield query_start + 1, end


def _add_value(
    assignment: Assignment, target: re.Match, operands: list[re.Match], constants: dict
) -> None:
    text = target.string
    operator = target["operator"] or "="
    if target.lastgroup in _VALUE_GROUPS:
        _add_template(assignment, text, *target.span(target.lastgroup), constants)
    if "+" in operator and assignment.name in constants:
        assignment.add_constant(constants[assignment.name])
    for operand in filter(lambda operand: not operand["call"], operands):
        if operand["quote"]:
            _add_template(assignment, text, *operand.span("string"), constants)
        elif operand["bare"] in constants:
            assignment.add_constant(constants[operand["bare"]])
        elif _REFERENCE.match(operand["bare"]) or (
            len(operands) == 1 and _is_config_literal(operand, operator)
        ):
            _add_template(assignment, text, *operand.span("bare"), constants)


def _is_config_literal(operand: re.Match, operator: str) -> bool:
    """Check whether an unquoted value is a config literal rather than a variable or a word in prose."""
    at_line_end = bool(_LINE_END.match(operand.string, operand.end()))
    if _IDENTIFIER.fullmatch(operand["bare"]):
        return (
            at_line_end
            and operand["bare"].isalpha()
            and not score_name_sensitivity(operand["bare"])
        )
    return at_line_end or operator == "="


def _add_template(
    assignment: Assignment, text: str, start: int, end: int, constants: dict
) -> None:
    """Add an interpolated value, resolving ``${name}``, ``$name`` and ``{name}`` against known constants."""
    for reference in _REFERENCE.finditer(text, start, end):
        constant = constants.get(reference[1] or reference[2])
        if constant or reference[1] or reference.span() == (start, end):
            assignment.add_literal(text, start, reference.start())
            start = reference.end()
        if constant:
            assignment.add_constant(constant)
    assignment.add_literal(text, start, end)
