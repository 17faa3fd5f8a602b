"""Transducers that deobfuscate text while tracking each character's source offsets."""

import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from typing import NamedTuple

import regex

# Maps Cyrillic and Greek letters, East Asian full stops and the minus sign to ASCII lookalikes.
HOMOGLYPHS = dict(
    zip(
        "аеорсухіјѕԁһӏԛԝАВЕКМНОРСТУХІЈЅαικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ。｡−",
        "aeopcyxijsdhlqwABEKMHOPCTYXIJSaikvopuABEZHIKMNOPTYX..-",
        strict=True,
    )
)
# The names of 0 to 9 in English, German, French and Spanish.
DIGIT_NAMES = {
    name: str(digit)
    for names in (
        "zero one two three four five six seven eight nine",
        "null eins zwei drei vier fünf sechs sieben acht neun",
        "zéro un deux trois quatre cinq six sept huit neuf",
        "cero uno dos tres cuatro cinco seis siete ocho nueve",
    )
    for digit, name in enumerate(names.split())
}
# When followed by one of these words, "at" is a preposition: "a look at the dot com years".
DETERMINERS = "the|a|an|this|that|each|every|my|your|his|her|its|our|their"

DIGIT_NAME_PATTERN = f"(?:{'|'.join(DIGIT_NAMES)})"
AT_WORD = "(?:at|arroba|arobase)"
DOT_WORD = "(?:dot|punkt|punto)"
OPEN, CLOSE = r" ?[\[({<] ?", r" ?[\])}>] ?"
OBFUSCATED_AT = f"(?:{OPEN}(?:{AT_WORD}|@){CLOSE}|_at_| @ )"
OBFUSCATED_DOT = rf"(?:{OPEN}(?:{DOT_WORD}|point|\.){CLOSE}|_dot_| {DOT_WORD} )"
ANY_DOT = rf"(?:{OBFUSCATED_DOT}|\.)"
DOMAIN_LABEL = "[a-z0-9-]++"
# Match a bare "at" before a domain if the domain or local part suggests an email address, unless
# a stronger "at" candidate follows, as in "write to me at jo dot doe at example dot org".
BARE_AT = (
    rf" {AT_WORD} (?!(?:{DETERMINERS}) )"
    rf"(?:(?=(?:{DOMAIN_LABEL}\.)*+{DOMAIN_LABEL}{OBFUSCATED_DOT})|(?<=[a-z0-9](?:{ANY_DOT}|_)[a-z0-9]+ \w+ ))"
    rf"(?=(?:{DOMAIN_LABEL}{ANY_DOT}(?=[a-z0-9]))++[a-z]{{2}}[a-z0-9-]*+"
    rf"(?!(?:{OBFUSCATED_AT}|@| {AT_WORD} ){DOMAIN_LABEL}{ANY_DOT}[a-z0-9]))"
)
# Match a spelled-out digit next to another, between digits, or adjacent to a digit or inner dot.
SPELLED_DIGITS = (
    rf"(?<!\pL)(?=\pL)(?:{DIGIT_NAME_PATTERN}(?:[ -]{DIGIT_NAME_PATTERN}(?!\pL))++"
    rf"|(?<=[0-9+]|\w\.){DIGIT_NAME_PATTERN}(?!\pL)"
    rf"|{DIGIT_NAME_PATTERN}(?=[0-9]|\.\w)"
    rf"|(?<=[0-9][ -]|plus ){DIGIT_NAME_PATTERN}(?=[ -][0-9(]))"
)
# RE2 prefilter: texts with no match can skip the transducers.
OBFUSCATION_HINT_PATTERN = (
    rf"[^\x00-\x7f\xc0-\xff]|(?i:\b{DOT_WORD}\b|_(at|dot)_|{OPEN}({AT_WORD}|point|[@.]){CLOSE}"
    rf"| [@.] |[._]\w+ {AT_WORD} |plus ?[0-9]|{DIGIT_NAME_PATTERN}[ .-]?[0-9]|[0-9+][ .-]?{DIGIT_NAME_PATTERN}"
    rf"|\b({DIGIT_NAME_PATTERN}|plus)[ .-]{DIGIT_NAME_PATTERN}\b)"
)


class Transducer(NamedTuple):
    """A rule that replaces each match of `pattern` with `rewrite(matched_text)`."""

    pattern: str
    rewrite: Callable[[str], str]


class Edit(NamedTuple):
    """A replacement's span in the transducer output and the input span it replaced."""

    start: int
    end: int
    source_start: int
    source_end: int


def _words_to_digits(names: str) -> str:
    return "".join(
        DIGIT_NAMES.get(name, name) for name in regex.split("[ -]", names.lower())
    )


TRANSDUCERS = (
    Transducer(r"[\p{Cf}\u20e3\ufe0f]+", lambda _: ""),
    Transducer(f"(?i){OBFUSCATED_AT}|{BARE_AT}", lambda _: "@"),
    Transducer(rf"(?i){OBFUSCATED_DOT}| \. ", lambda _: "."),
    Transducer(f"(?i){SPELLED_DIGITS}", _words_to_digits),
    Transducer(r"(?i)\bplus ?(?=[0-9])", lambda _: "+"),
)


class NormalisedText:
    """Deobfuscated `text` whose spans can be mapped back to source offsets."""

    def __init__(self, source: str):
        char_map = {
            ord(ch): folded
            for ch in set(source)
            if (folded := _fold_to_ascii(ch)) != ch
        }
        self.text = source.translate(char_map) if char_map else source
        self._passes: list[list[Edit]] = []
        for transducer in TRANSDUCERS:
            self._apply(transducer)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map the span [`start`, `end`) of the normalised text back to its source span."""
        for edits in reversed(self._passes):
            start = _source_span(edits, start)[0]
            end = _source_span(edits, end - 1)[1]
        return start, end

    def _apply(self, transducer: Transducer) -> None:
        edits = [Edit(0, 0, 0, 0)]

        def replace(match: regex.Match) -> str:
            replacement = transducer.rewrite(match[0])
            start = edits[-1].end + match.start() - edits[-1].source_end
            edits.append(Edit(start, start + len(replacement), *match.span()))
            return replacement

        self.text = regex.sub(transducer.pattern, replace, self.text)
        self._passes.append(edits)


def _fold_to_ascii(character: str) -> str:
    """Fold a character to its single-character ASCII equivalent, if any, preserving offsets."""
    if character.isascii():
        return character
    if character.isdecimal():
        return str(int(character))
    if unicodedata.category(character) == "Pd":
        return "-"
    normalised = unicodedata.normalize("NFKC", character)
    is_ascii_char = len(normalised) == 1 and normalised.isascii()
    return normalised if is_ascii_char else HOMOGLYPHS.get(character, character)


def _source_span(edits: list[Edit], position: int) -> tuple[int, int]:
    """Return the input span that produced the output character at `position`."""
    edit = edits[bisect_right(edits, position, key=lambda edit: edit.start) - 1]
    if position < edit.end:
        return edit.source_start, edit.source_end
    source_position = edit.source_end + position - edit.end
    return source_position, source_position + 1
