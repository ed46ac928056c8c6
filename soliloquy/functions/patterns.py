"""Java regular expressions that reproduce Python's Unicode-aware string semantics.

Java's ``\\s`` and ``\\d`` are ASCII-only by default, while subtitle text is full of
no-break spaces, em spaces, U+0085 and Arabic-Indic or full-width digits.  The classes
below spell out the Unicode sets explicitly so every rule runs as a JVM regular
expression inside whole-stage codegen, with no Python UDF.

Whitespace is U+0009-U+000D, U+001C-U+001F, U+0085 and every Unicode separator
(categories Zs, Zl, Zp).  U+200B (zero-width space) is *not* whitespace.
"""

WS_CLASS = r"\t-\r\x1c-\x1f\x85\p{Z}"
WS = f"[{WS_CLASS}]"
NOT_WS = f"[^{WS_CLASS}]"
# Decimal digits encoded in Unicode 14 and 15 (Tangsa, Kawi, Nag Mundari), which Python
# knows and a Java 17 regex does not; on a newer JVM they are already in \p{Nd}.
NEWER_DIGITS = r"\x{16AC0}-\x{16AC9}\x{11F50}-\x{11F59}\x{1E4F0}-\x{1E4F9}"
DIGIT = rf"[\p{{Nd}}{NEWER_DIGITS}]"
# Other letters and numbers encoded in Unicode 14 to 15.1, which a Java 17 regex does not know.
NEWER_LETTERS = """
870-887 889-88E 8B5-8B5 8C8-8C9 C5D-C5D CDD-CDD 170D-170D 171F-171F 1B4C-1B4C 2C2F-2C2F 2C5F-2C5F
9FFD-9FFF A7C0-A7C1 A7D0-A7D1 A7D3-A7D3 A7D5-A7D9 A7F2-A7F4 10570-1057A 1057C-1058A 1058C-10592
10594-10595 10597-105A1 105A3-105B1 105B3-105B9 105BB-105BC 10780-10785 10787-107B0 107B2-107BA
10F70-10F81 11071-11072 11075-11075 1123F-11240 11740-11746 11AB0-11ABF 11F02-11F02 11F04-11F10
11F12-11F33 12F90-12FF0 1342F-1342F 13441-13446 16A70-16ABE 1AFF0-1AFF3 1AFF5-1AFFB 1AFFD-1AFFE
1B11F-1B122 1B132-1B132 1B155-1B155 1D2C0-1D2D3 1DF00-1DF1E 1DF25-1DF2A 1E030-1E06D 1E290-1E2AD
1E4D0-1E4EB 1E7E0-1E7E6 1E7E8-1E7EB 1E7ED-1E7EE 1E7F0-1E7FE 2A6DE-2A6DF 2B735-2B739 2EBF0-2EE5D
31350-323AF
"""
_NEWER = "".join("\\x{%s}-\\x{%s}" % tuple(span.split("-")) for span in NEWER_LETTERS.split())
WORD = rf"[\p{{L}}\p{{N}}_{NEWER_DIGITS}{_NEWER}]"

# The characters of WS, all below U+3001, for trimming without a regular expression.
WS_CHARS = "".join(c for c in map(chr, range(0x3001)) if c.isspace())

# The eight subtitle cleaning rules, in the order they are applied.
# 1. A whole one-line text in square brackets keeps only its inside.  (?d) makes '.'
#    exclude only LF and lets '$' match before one final LF, as in Python.
STAGE_DIRECTION = r"(?d)\A\[(.*)\]$"
# 2. Any square bracket not preceded by a backslash.
BRACKETS = r"(?<!\\)[\[\]]"
# 3. A text that is nothing but a clock time.
CLOCK_TIME = rf"\A{WS}*+{DIGIT}{{1,2}}:{DIGIT}{{2}}(?::{DIGIT}{{2}})?(?:[.,]{DIGIT}+)?{WS}*+\z"
# 4. A leading 'SS, mmm ' timecode fragment.
LEADING_TIMECODE = rf"\A{WS}*+{DIGIT}{{2}},{WS}*+{DIGIT}{{3}}{WS}++"
# 5. A trailing 'N HH:' timecode fragment (three digits or more, then a colon).  The
#    leftmost match never starts right after whitespace, nor inside a digit run, so
#    the lookbehinds only skip start positions that cannot be leftmost; they keep the
#    search linear on long digit or space runs.
TRAILING_TIMECODE = (
    rf"(?<!{WS})(?:(?<!{DIGIT})|(?={WS}))"
    rf"{WS}*{DIGIT}+{WS}*{DIGIT}{{2}}:{WS}*+\z"
)
# 6. Any non-empty angle-bracket tag, across lines.  HTML_TAG_OR_TAIL also matches (as
#    group 1) a '<' with no '>' after it together with the rest of the text; replacing by
#    "$1" deletes tags and keeps that tail, in linear time.
HTML_TAG_OR_TAIL = r"<[^>]++>|(<[^>]*+\z)"
# 7. Named and decimal entities; hexadecimal ones are not matched.
HTML_ENTITY = rf"&{WORD}++;|&#{DIGIT}++;"
# 8. Whitespace runs.
WS_RUN = f"{WS}+"
