"""Detect and mask personally identifiable information (PII) using only built-in Spark functions.

A regex finds candidate spans, a validator such as a checksum confirms them, and nearby cue words adjust
their scores. Patterns use possessive quantifiers to prevent catastrophic backtracking and stack overflows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.arrays import evaluate_once
from tidemill.llm.expressions import running_max_end, find_match_spans, mask_spans

MIN_SCORE = 0.5

# Size of the context window searched for cue words, and the score adjustment when one is found.
_CONTEXT_CHARACTERS = 40
_CUE_WEIGHT = 0.35


def _extract_digits(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("[0-9]"), 0)


def is_card_number(text: Column) -> Column:
    """Check that the text has 12 to 19 digits and passes the Luhn checksum."""

    def luhn_value(digit: Column, position: Column) -> Column:
        value = digit.cast("int") * (1 + position % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    def validate_digits(digits: Column) -> Column:
        checksum = F.aggregate(
            F.transform(F.reverse(digits), luhn_value),
            F.lit(0),
            lambda acc, value: acc + value,
        )
        return F.size(digits).between(12, 19) & (checksum % 10 == 0)

    return evaluate_once(_extract_digits(text), validate_digits)


def is_iban(text: Column) -> Column:
    """Validate the IBAN length and mod-97 checksum.

    With the first four characters moved to the end and letters mapped to 10-35, the remainder must be 1.
    """

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    characters = F.regexp_extract_all(
        F.concat(F.substr(text, F.lit(5)), F.left(text, F.lit(4))), F.lit("[A-Z0-9]"), 0
    )
    return F.size(characters).between(15, 34) & (
        F.aggregate(characters, F.lit(0), update_remainder) == 1
    )


def is_ip_address(text: Column) -> Column:
    """Check that every dot-separated octet is at most 255."""
    return F.forall(
        F.split(text, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def is_phone_number(text: Column) -> Column:
    """Check that the text has 9 to 15 digits."""
    return F.size(_extract_digits(text)).between(9, 15)


def is_social_security_number(text: Column) -> Column:
    """Check that the SSN has no area, group or serial number that is never issued."""
    return ~text.rlike("^(000|666|9)|-00-|-0000")


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one type of PII.

    Attributes:
        pattern: Java regular expression that matches candidate spans.
        is_valid: Validator for the matched text. Invalid matches are dropped without retrying a shorter match.
        score: Score of a valid span before cue adjustments.
        cues, doubts: Regex alternations of context words that raise and lower the score, respectively.
        base: Whether to report valid spans regardless of score or overlap.
        needs: Prefilter characters. Every match contains at least one, so texts with none are skipped.
    """

    kind: str
    pattern: str
    score: float
    is_valid: Callable[[Column], Column] | None = None
    cues: str | None = None
    doubts: str | None = None
    base: bool = False
    needs: str = "0123456789"


_CARD_CUES = (
    "card|credit|debit|visa|mastercard|amex|payment|cvv|kreditkarte|carte|tarjeta"
)
_PHONE_CUES = "phone|telephone|tel|mobile|cell|call|fax|telefon|téléphone|teléfono"
_NUMBER_NEGATIVE_CUES = "order|invoice|tracking|serial|isbn|sku|part"

RECOGNIZERS = (
    Recognizer(
        "email",
        # A leftmost match starts at the beginning of a run of these characters or at the end of the previous match.
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.85,
        cues="e-?mail|mailto|contact|courriel|correo",
        base=True,
        needs="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        0.6,
        is_ip_address,
        cues="ip|host|address|client|server|login",
        doubts="version|release|build|section",
        base=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){11,}+",
        0.6,
        is_card_number,
        _CARD_CUES,
        _NUMBER_NEGATIVE_CUES,
        base=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.65,
        is_phone_number,
        _PHONE_CUES,
        base=True,
        needs="+",
    ),
    # Catch card numbers adjacent to another number, which the "card" pattern would merge into one match.
    Recognizer(
        "adjacent_card",
        r"[2-6](?<![A-Za-z0-9].)[0-9]{3}(?:[0-9]{11,12}+|(?:[ -][0-9]{4}){3})(?![A-Za-z0-9])",
        0.55,
        is_card_number,
        _CARD_CUES,
        _NUMBER_NEGATIVE_CUES,
    ),
    Recognizer(
        "iban",
        r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}"
        r"(?:[A-Z0-9]{11,30}+|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![A-Za-z0-9])",
        0.8,
        is_iban,
        "iban|account|bank|transfer|konto|compte|cuenta",
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![A-Za-z0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![A-Za-z0-9-])",
        0.4,
        is_social_security_number,
        "ssn|social security|taxpayer",
        _NUMBER_NEGATIVE_CUES,
    ),
    Recognizer(
        "national_phone",
        r"(?:\([0-9]{3}\) ?|[0-9](?<![A-Za-z0-9.-].)[0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}(?![A-Za-z0-9])",
        0.5,
        is_phone_number,
        _PHONE_CUES,
        _NUMBER_NEGATIVE_CUES,
    ),
)


def _scored_spans(
    text: Column, recognizer: Recognizer, rank: int, min_score: float
) -> Column:
    def has_cue(context: Column, cues: str | None) -> Column:
        return (
            context.rlike(rf"(?iu)(?<!\p{{L}})(?:{cues})(?!\p{{L}})").cast("int")
            if cues
            else F.lit(0)
        )

    def score_match(match: Column) -> Column:
        evidence = has_cue(match["around"], recognizer.cues) - has_cue(
            match["around"], recognizer.doubts
        )
        adjusted_score = F.round(recognizer.score + _CUE_WEIGHT * evidence, 6)
        return F.struct(
            match["start"].alias("start"),
            F.lit(rank).alias("rank"),
            match["end"].alias("end"),
            F.lit(recognizer.kind).alias("kind"),
            F.greatest(F.lit(0), F.least(F.lit(1), adjusted_score)).alias("score"),
            F.lit(recognizer.base).alias("base"),
        )

    matches = find_match_spans(text, recognizer.pattern, _CONTEXT_CHARACTERS)
    if recognizer.is_valid:
        matches = F.filter(matches, lambda match: recognizer.is_valid(match["text"]))
    return F.filter(
        F.transform(matches, score_match),
        lambda span: span["base"] | (span["score"] >= min_score),
    )


def find_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return an array of PII spans with `kind`, `start`, `end` (code points, exclusive), `score` and `base`.

    Spans are sorted by start, then by recognizer order. Non-`base` spans must score at least `min_score`
    and end after all preceding spans. Null or empty text has no spans.
    """
    text, required_chars = text.cast("string"), list(
        dict.fromkeys(recognizer.needs for recognizer in recognizers)
    )
    prefilter_flags = F.array(
        *(
            F.exists(F.lit(list(chars)), lambda char: F.contains(text, char))
            for chars in required_chars
        )
    )

    def run_recognizers(flags: Column) -> Column:
        span_arrays = (
            F.when(
                flags[required_chars.index(recognizer.needs)],
                _scored_spans(text, recognizer, rank, min_score),
            ).otherwise(F.array())
            for rank, recognizer in enumerate(recognizers)
        )
        return F.sort_array(F.concat(*span_arrays))

    def drop_redundant_spans(spans: Column) -> Column:
        return evaluate_once(
            running_max_end(spans),
            lambda max_ends: F.filter(
                spans, lambda span, i: span["base"] | (span["end"] > max_ends[i])
            ),
        )

    fields = ("kind", "start", "end", "score", "base")
    spans = evaluate_once(
        evaluate_once(prefilter_flags, run_recognizers), drop_redundant_spans
    )
    return F.transform(
        spans, lambda span: F.struct(*(span[name].alias(name) for name in fields))
    )


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add or replace the `spans` column with the result of `find_pii_spans` on `text`. Requires no shuffle."""
    return docs.withColumn(
        "spans", find_pii_spans(F.col("text"), recognizers, min_score)
    )


def mask_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Mask PII in the `text` column using `mask_spans`. Null text and text without PII are left unchanged."""
    return docs.withColumn(
        "text",
        mask_spans(
            F.col("text"), find_pii_spans(F.col("text"), recognizers, min_score)
        ),
    )
