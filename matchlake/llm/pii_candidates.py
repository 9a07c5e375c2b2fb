"""Generate candidate PII spans and extract their features, entirely in Spark SQL.

The patterns use bounded backtracking and never restart inside a character run that already failed to match, so
they need linear time and constant stack space on any input.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "ssn", "secret")
CONTEXT_CHARS = 32

_MAX_FEATURE_COUNT = 63


def luhn_sum(digits: Column) -> Column:
    """Compute the Luhn sum of a digit string. The number is valid if the sum is a multiple of 10."""
    reversed_digits = F.split(F.reverse(digits), "").cast("array<int>")
    terms = F.transform(reversed_digits, lambda digit, i: digit * (1 + i % 2))
    return F.aggregate(
        terms, F.lit(0), lambda acc, term: acc + term % 10 + (term > 9).cast("int")
    )


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_card(value: Column) -> Column:
    digits = _extract_digits(value)
    return F.when(
        F.length(digits).between(14, 19), luhn_sum(digits) % 10 == 0
    ).otherwise(False)


def _is_ip(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


class CandidateGenerator(NamedTuple):
    """A rule that generates candidates from the leftmost, non-overlapping matches of ``pattern``.

    ``needs`` is a prefilter regex that every match must contain. A match that passes the ``proof`` validator is
    treated as PII regardless of its model score.
    """

    kind: str
    needs: str
    pattern: str
    proof: Callable[[Column], Column] | None = None


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_DOMAIN_LABEL = "[A-Za-z0-9-]++"
_OBFUSCATED_AT = r"(?: ?[\[({](?i:at)[\])}] ?| (?i:at) | @ )"
_OBFUSCATED_DOT = r"(?: ?[\[({](?i:dot)[\])}] ?| (?i:dot) |\.)"
_SECRET_CHAR = "[A-Za-z0-9_+/-]"

GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})++",
        lambda _: F.lit(True),
    ),
    CandidateGenerator(
        "ip", "[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip
    ),
    CandidateGenerator("card", "[0-9]", r"[0-9](?:[ -]?[0-9])++", _is_card),
    CandidateGenerator("phone", "[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
    CandidateGenerator(
        "email",
        "",
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++{_OBFUSCATED_AT}{_DOMAIN_LABEL}(?:{_OBFUSCATED_DOT}{_DOMAIN_LABEL})++",
    ),
    CandidateGenerator(
        "ip",
        ":",
        r"(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![0-9A-Za-z])",
    ),
    CandidateGenerator(
        "card", "[0-9]", r"(?<![0-9])[0-9]{4}(?:[ .-]?[0-9]{4}){3}(?![0-9])"
    ),
    CandidateGenerator(
        "phone",
        "[0-9]",
        r"(?<![0-9])(?:\+[0-9]{1,3} )?\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9])",
    ),
    CandidateGenerator(
        "phone",
        "[0-9]",
        r"(?<![0-9])\(?0[0-9]{1,4}\)?(?:[ ./-]?[0-9]{2,4}){2,4}(?![0-9])",
    ),
    CandidateGenerator(
        "ssn", "[0-9]", r"(?<![0-9])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])"
    ),
    CandidateGenerator(
        "secret",
        "",
        rf"(?<!{_SECRET_CHAR})(?={_SECRET_CHAR}{{20}})(?![A-Z]?[a-z]++(?!{_SECRET_CHAR})){_SECRET_CHAR}++={{0,2}}",
    ),
)

# Feature patterns: match counts within a candidate, then match flags for its value, left context and right context.
_COUNT_PATTERNS = (
    "(?s).",
    "[0-9]",
    "[A-Z]",
    "[a-z]",
    "[g-zG-Z]",
    " ",
    r"\.",
    "-",
    ":",
    "/",
    r"[\[({]",
    "[A-Za-z][0-9]",
)
_VALUE_PATTERNS = (
    "^0",
    "^[3-6]",
    r"^\+",
    "::",
    r"(?i)\bdot\b",
    "^(?:AKIA|AIza|gh[opsu]_|[ps]k[_-]|xox[abp]-)",
)
_LEFT_CONTEXT_PATTERNS = (
    r"(?i)\b(?:e-?mail|mail|contact|write|correo|courriel)",
    r"(?i)\b(?:ip|ipv6|host|server|address|client|login)",
    r"(?i)\b(?:card|visa|mastercard|amex|tarjeta|carte|kreditkarte)",
    r"(?i)\b(?:call|phone|tel|tél|mobile|fax|ring)",
    r"(?i)\b(?:ssn|social security|tax id)",
    r"(?i)token|secret|key|passw|bearer|credential",
    r"(?i)\b(?:order|invoice|serial|tracking|isbn|version|build|commit|checksum|sha|total|part|ticket)",
    r"""[=:]\s*["']?\z""",
    r"(?:[A-Za-z]|[0-9][./-])\z",
    r"[0-9)] \z",
)
_RIGHT_CONTEXT_PATTERNS = (r"^(?:[A-Za-z]|[./-][0-9])", "^ [0-9]", r"""^["']""")


def generate_candidates(df: DataFrame) -> DataFrame:
    """Extract possibly overlapping candidates from ``(key, text)`` rows, deduplicated and partitioned by key.

    Returns ``key``, ``kind``, ``start`` and ``end`` (in code points), ``proven`` (whether a rule validated the span)
    and ``features``. Only the candidates and a few characters of context are shuffled.
    """
    text = F.col("text")

    def find_matches(generator: CandidateGenerator) -> Column:
        values = F.regexp_extract_all(text, F.lit(generator.pattern), 0).alias("values")
        matches = F.struct(values, F.split(text, generator.pattern).alias("gaps"))
        return F.when(
            text.rlike(generator.needs), F.when(text.rlike(generator.pattern), matches)
        )

    def build_candidate(value: Column, i: Column) -> Column:
        gap = F.col("found.gaps")[i]
        next_gap = F.col("found.gaps")[i + 1]
        left_context = F.concat_ws("", F.get("found.values", i - 1), gap)
        right_context = F.concat_ws("", next_gap, F.get("found.values", i + 1))
        return F.struct(
            i.alias("nth"),
            value.alias("value"),
            (F.length(gap) + F.length(value)).alias("advance"),
            F.right(left_context, F.lit(CONTEXT_CHARS)).alias("before"),
            F.left(right_context, F.lit(CONTEXT_CHARS)).alias("after"),
        )

    doc_matches = df.select(
        "key", F.array(*map(find_matches, GENERATORS)).alias("found")
    )
    exploded = doc_matches.select(
        "key", F.posexplode_outer("found").alias("generator", "found")
    )
    candidates = exploded.select(
        "key", "generator", F.inline(F.transform("found.values", build_candidate))
    ).distinct()
    end = F.sum("advance").over(Window.partitionBy("key", "generator").orderBy("nth"))

    value = F.col("value")
    generator_id = F.col("generator")
    validations = (
        F.when(generator_id == i, gen.proof(value))
        for i, gen in enumerate(GENERATORS)
        if gen.proof
    )
    return (
        candidates.repartition("key")
        .withColumn("end", end)
        .select(
            "key",
            F.lit([gen.kind for gen in GENERATORS])[generator_id].alias("kind"),
            (F.col("end") - F.length(value)).alias("start"),
            "end",
            F.coalesce(*validations, F.lit(False)).alias("proven"),
            _extract_features(value, generator_id).alias("features"),
        )
    )


def _extract_features(value: Column, generator_id: Column) -> Column:
    features = [
        *(generator_id == i for i in range(len(GENERATORS))),
        *(
            F.least(F.regexp_count(value, F.lit(pattern)), F.lit(_MAX_FEATURE_COUNT))
            for pattern in _COUNT_PATTERNS
        ),
        _is_card(value),
        _is_ip(value),
        *(value.rlike(pattern) for pattern in _VALUE_PATTERNS),
        *(F.col("before").rlike(pattern) for pattern in _LEFT_CONTEXT_PATTERNS),
        *(F.col("after").rlike(pattern) for pattern in _RIGHT_CONTEXT_PATTERNS),
    ]
    return F.array(*(feature.cast("int") for feature in features))
