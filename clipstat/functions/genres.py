"""Ordered keyword rules that label a video's cleaned search text with a genre."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The genre rules, in evaluation order: (label, regular expression). The first
# rule that matches anywhere in the cleaned text decides. These exact patterns
# define the reports, quirks included: 'reggaet[on]' ends in a one-character
# class, so the full word 'reggaeton' does not match; 'pop ' needs a following
# word; 'r&b' and Cyrillic letters never survive cleaning; later rules repeat
# terms that earlier rules already take. 'k[\s-]?pop' has no closing boundary.
GENRE_RULES: list[tuple[str, str]] = [
    ("k_pop", r"\b(k[\s-]?pop)"),
    ("reggaeton", r"\b(reggaet[on]|perreo|dembow|urbano)\b"),
    ("hip_hop", r"\b(hip[\s-]?hop|hip|rap|trap|r&b|street)\b"),
    ("salsa", r"\b(salsa|timba|guaracha|mambo|guaguanco)\b"),
    ("pop", r"\b(pop |indie[\s-]?pop|indie)\b"),
    ("rock", r"\b(rock|metal|punk|grunge|heavy)\b"),
    ("electro", r"\b(electronica|edm|house|dubstep|trance|dj)\b"),
    ("cumbia", r"\b(cumbia|chicha|villera)\b"),
    ("brazilian_funk", r"\b(kondzilla|funk|carioca)\b"),
    ("indian", r"\b(assamese|hindi|bollywood|desi)\b"),
    ("romantic", r"\b(love|romantic|sad|balada)\b"),
    ("instrumental", r"\b(piano|guitar|instrumental)\b"),
    ("lofi", r"\b(lofi|chill)\b"),
    ("anime", r"\b(anime|amv|opening|ending)\b"),
    ("ambient", r"\b(relax|sleep|study|ambient|meditation)\b"),
    ("meditation", r"\b(meditation|sleep|relax|healing|369hz|432hz)\b"),
    ("ambient", r"\b(ambient|study|piano|instrumental)\b"),
    ("latin", r"\b(balada|latino|spanish|cumbia|salsa)\b"),
    ("religious", r"\b(liturgia|worship|gospel|church)\b"),
    ("russian", r"[а-яА-Я]"),
]

# Rules that match what their terms say: the full word 'reggaeton', a plain
# word 'pop', and tag-separated text. Pass as ``rules=`` to classify_genre.
CORRECTED_RULES: list[tuple[str, str]] = [
    (label, pattern.replace("reggaet[on]", "reggaeto?n?").replace("pop |", "pop|"))
    for label, pattern in GENRE_RULES
]

OTHER = "other"


def any_rule(rules: list[tuple[str, str]]) -> str:
    """One pattern that matches where any of the rules does; what all alternatives start with is tried once."""
    patterns = list(dict.fromkeys(pattern for _, pattern in rules))
    at_word = [p.removeprefix(r"\b") for p in patterns if p.startswith(r"\b")]
    others = [p for p in patterns if not p.startswith(r"\b")]
    return "|".join(others + ([rf"\b(?:{'|'.join(at_word)})"] if at_word else []))


def classify_genre(text_clean: Column | str, rules: list[tuple[str, str]] | None = None) -> Column:
    """Label of the first rule whose pattern occurs in the text, else 'other'.

    One CASE WHEN chain: evaluation stops at the first match, and the patterns
    are literals, compiled once per task. A text without any term is searched
    once, for all rules together.
    """
    t = F.col(text_clean) if isinstance(text_clean, str) else text_clean
    rules = GENRE_RULES if rules is None else rules
    expr = F.when(~t.rlike(any_rule(rules)), F.lit(OTHER)) if rules else None
    for label, pattern in rules:
        cond = t.rlike(pattern)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(OTHER) if expr is None else expr.otherwise(F.lit(OTHER))


#: What the reports' rules miss: two whole words, and two terms that don't survive cleaning.
REGGAETON, POP, RNB, CYRILLIC = r"\breggaeton\b", r"\bpop\b", r"(?i)(?<![\p{L}\p{N}])r&b(?![\p{L}\p{N}])", r"(?iu)[а-я]"


def corrected_genre(text_clean: Column, text: Column) -> Column:
    """``classify_genre`` with the known faults of its rules corrected.

    'r&b' and Cyrillic letters are looked for in ``text``, as it was before cleaning.
    """
    more = {"reggaeton": text_clean.rlike(REGGAETON), "pop": text_clean.rlike(POP), "hip_hop": text.rlike(RNB),
            "russian": text.rlike(CYRILLIC)}
    found = F.when(F.lit(False), F.lit(OTHER))
    for label, pattern in GENRE_RULES:
        found = found.when(text_clean.rlike(pattern) | more.get(label, F.lit(False)), F.lit(label))
    return found.otherwise(F.lit(OTHER))


def genre_rule_index(text_clean: Column | str, rules: list[tuple[str, str]] | None = None) -> Column:
    """1-based number of the rule that labels the text, or NULL for 'other'."""
    t = F.col(text_clean) if isinstance(text_clean, str) else text_clean
    rules = GENRE_RULES if rules is None else rules
    expr = None
    for i, (_, pattern) in enumerate(rules, start=1):
        cond = t.rlike(pattern)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return F.lit(None).cast("int") if expr is None else expr
