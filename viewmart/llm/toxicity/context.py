"""Context heuristics that distinguish abusive use of a term from a mention of it."""

import re

# Size of the context window on each side of a term, in bytes.
CONTEXT_CHARS = 120

# Cue words for reported speech or discussion of a word, negation, and second-person address, in
# English, German, French and Spanish.
_REPORTING_CUES = (
    "said says wrote called calling quoted shouted word words term slur insult"
    " sagte nannte wort begriff déclaré traité terme insulte dijo llamó palabra insulto"
)
_NEGATION_CUES = "not never isn aren wasn nobody kein keine niemals jamais nunca nadie"
_SECOND_PERSON_CUES = "you your yourself du dich dein tu toi vous eres usted"


def _compile_cue_pattern(cues: str, max_gap_words: int) -> re.Pattern:
    """Compile a regex for a cue within ``max_gap_words`` words of the end, in the same sentence."""
    gap = r"[^\w.!?\n]+"
    return re.compile(
        rf"\b(?:{'|'.join(cues.split())}){gap}(?:\w+{gap}){{0,{max_gap_words}}}\Z"
    )


# Score multipliers applied when a term follows a cue or is quoted.
_CUE_WEIGHTS = (
    (_compile_cue_pattern(_REPORTING_CUES, 4), 0.3),
    (_compile_cue_pattern(_NEGATION_CUES, 2), 0.4),
    (_compile_cue_pattern(_SECOND_PERSON_CUES, 3), 1.5),
)
_QUOTED_WEIGHT = 0.2
# A term whose combined multiplier is below this is treated as a mention, not abuse.
_MIN_ABUSIVE_WEIGHT = 0.5

_OPEN_QUOTE = re.compile(
    r"""(?:[“„«‘]|(?<!\w)["'](?=\w|\Z))(?:[^"'”“»’\n]|(?<=\w)['’](?=\w))*\Z"""
)
_CLOSING_QUOTE = re.compile(r"""[^\n]*?["'”“»’](?!\w)""")
_QUOTED_LINE = re.compile(r"(?:\A|\n) *>[^\n]*\Z")


def abuse_factor(before: str, after: str) -> float:
    """Return a term's multiplier: 1 by default, higher if it targets the reader, 0 for mentions."""
    in_quotes = _OPEN_QUOTE.search(before) and _CLOSING_QUOTE.match(after)
    factor = _QUOTED_WEIGHT if in_quotes or _QUOTED_LINE.search(before) else 1.0
    for pattern, multiplier in _CUE_WEIGHTS:
        if pattern.search(before):
            factor *= multiplier
    return factor if factor >= _MIN_ABUSIVE_WEIGHT else 0.0
