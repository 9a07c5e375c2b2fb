"""Synthetic labelled sentences for training the PII detector when no annotated data is available.

Values are generated randomly from templates. Hard negatives such as order numbers and checksums are generated the
same way but left unlabelled, so the model has to learn to distinguish them from PII.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.literals import constant_array
from matchlake.llm.pii_candidates import luhn_sum

# Character set for each template placeholder. A trailing "!" is a valid Luhn check digit, and "?" an invalid one.
_ALPHABETS = {
    "#": string.digits,
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "%": string.digits + "abcdef",
    "&": string.digits + string.ascii_uppercase,
    "*": string.digits + string.ascii_letters,
}
_GENERIC_PREFIXES = ["", "~~~ ~~~~~ ", "^~~~~ ~~, ", "~~~~~~.\n", "see: ", "~~~ #### "]
_NON_PII_PREFIXES = [
    "order ",
    "Invoice no. ",
    "serial: ",
    "tracking number ",
    "part ",
    "ticket ",
    "a total of ",
]
_SECRET_PREFIXES = [
    'token = "',
    "api_key: ",
    "password=",
    "Bearer ",
    "SECRET_KEY='",
    "the access key is ",
]
_SUFFIXES = ["", ".", " ~~~ ~~~~~", ", ~~~~", ".\n^~~~ ~~", '"', " #### ~~"]
_RANDOM_STRING_TEMPLATES = ["%" * 32, "%" * 40, "%" * 64, "*" * 24, "*" * 43 + "="]

# (PII kind or None for hard negatives, value templates, prefix templates)
_EXAMPLE_TEMPLATES = [
    ("email", ["~~~~.~~~~~@~~~~~.com", "~~~##@~~~~.~~~~~.org"], _GENERIC_PREFIXES),
    (
        "email",
        [
            "~~~~ [at] ~~~~~ [dot] com",
            "~~~.~~~~(at)~~~~.de",
            "~~~~~ at ~~~~ dot org",
            "~~~## AT ~~~~ DOT net",
        ],
        [*_GENERIC_PREFIXES, "write to "],
    ),
    (
        "email",
        ["~~~~~ at ~~~~~.com", "~~~.~~~~ @ ~~~~.org"],
        ["e-mail: ", "contact ", "write to "],
    ),
    (
        None,
        [
            "~~~~~ at ~~~~~.com",
            "~~~~ at #.##",
            "~~~~~~ at ##.##",
            "## @ #.##",
            "~~~ at ~~~~.^~~",
        ],
        _GENERIC_PREFIXES,
    ),
    ("ip", ["1##.##.1##.#", "##.1##.#.##"], _GENERIC_PREFIXES),
    (
        "ip",
        [
            "2001:%%%:%%%%:%%%%:%%%%:%%%%:%%%:%%%%",
            "fe80::%%%%:%%%%:%%%%",
            "2a0%:%%%%:%%::%%%",
        ],
        [*_GENERIC_PREFIXES, "client "],
    ),
    (
        None,
        ["1#:##:##", "0#:##:##", "#:##:##", "#:#:#", "#.#.9##.####", "3##.4##.5##.6##"],
        [*_GENERIC_PREFIXES, "version "],
    ),
    (
        "card",
        [
            "4##############!",
            "5### #### #### ###!",
            "4###-####-####-###!",
            "5###.####.####.###!",
            "37############!",
        ],
        [*_GENERIC_PREFIXES, "card "],
    ),
    (
        "card",
        ["4##############?", "5### #### #### ###?"],
        ["card number ", "Visa: ", "tarjeta ", "my credit card is "],
    ),
    (
        None,
        [
            "###############?",
            "4##############?",
            "#### #### #### ###?",
            "978-#-###-#####-#",
        ],
        [*_GENERIC_PREFIXES, *_NON_PII_PREFIXES],
    ),
    (
        "phone",
        [
            "+1 (###) ###-####",
            "+44 ## #### ####",
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "0# ## ## ## ##",
            "0## #### ####",
        ],
        [*_GENERIC_PREFIXES, "call "],
    ),
    (
        "phone",
        ["##########", "### ### ####", "0###/######", "0#########"],
        ["call ", "Tel. ", "phone: ", "mobile "],
    ),
    ("ssn", ["###-##-####"], [*_GENERIC_PREFIXES, "SSN "]),
    (
        "ssn",
        ["#########", "### ## ####"],
        ["SSN: ", "social security number ", "tax id "],
    ),
    (
        None,
        [
            "#" * 10,
            "#" * 9,
            "0#/##/20##",
            "20##-0#-1#",
            "0#.0#.19##",
            "####",
            "##",
            "# ### ###",
            "0.########",
        ],
        [*_GENERIC_PREFIXES, *_NON_PII_PREFIXES],
    ),
    (None, ["###-###-####", "###-##-####"], _NON_PII_PREFIXES),
    (
        "secret",
        ["AKIA" + "&" * 16, "AKIA" + "^" * 16, "ghp_" + "*" * 36, "sk-" + "*" * 32],
        _GENERIC_PREFIXES + _SECRET_PREFIXES,
    ),
    ("secret", _RANDOM_STRING_TEMPLATES, _SECRET_PREFIXES),
    (
        None,
        _RANDOM_STRING_TEMPLATES,
        [*_GENERIC_PREFIXES, "commit ", "checksum: ", 'sha256 = "'],
    ),
    (
        None,
        [
            "^" * 20,
            "^" * 26,
            "~~~~~-~~~-~~~~~~~-~~~~-####",
            "~~~/~~~~~/20##/~~~~~~_~~~~",
            "^~~~~~^~~~~~~^~~~~~~~~",
        ],
        [*_GENERIC_PREFIXES, "the key word is "],
    ),
]


def generate_synthetic_examples(
    spark: SparkSession, n_examples: int = 10_000, seed: int = 0
) -> DataFrame:
    """Generate ``(text, spans)`` rows for ``fit_detector``, each with one labelled value or one hard negative."""

    def random_choice(options: Column, *salts: Column | str) -> Column:
        return options[
            F.pmod(
                F.xxhash64("id", F.lit(seed), *map(F.lit, salts)), F.size(options)
            ).cast("int")
        ]

    alphabets = F.create_map(
        *(
            F.lit(item)
            for symbol, chars in _ALPHABETS.items()
            for item in (symbol, list(chars))
        )
    )

    def render_template(templates: Column, name: str) -> Column:
        symbols = F.split(random_choice(templates, name), "")
        chars = F.transform(
            symbols,
            lambda symbol, i: F.coalesce(
                random_choice(alphabets[symbol], name, i), symbol
            ),
        )
        return F.array_join(chars, "").alias(name)

    template_groups = constant_array(
        [dict(zip(("kind", "shapes", "leads"), group)) for group in _EXAMPLE_TEMPLATES],
        "struct<kind: string, shapes: array<string>, leads: array<string>>",
    )
    samples = (
        spark.range(n_examples)
        .withColumn("family", random_choice(template_groups, "family"))
        .select(
            "family.kind",
            render_template(F.col("family.leads"), "lead"),
            render_template(F.col("family.shapes"), "value"),
            render_template(F.lit(_SUFFIXES), "ending"),
        )
    )
    payload = F.regexp_replace("value", r"[!?]\z", "")
    luhn_complement = -luhn_sum(
        F.concat(F.regexp_replace("value", "[^0-9]", ""), F.lit("0"))
    )
    check_digit = F.pmod(
        luhn_complement + F.col("value").endswith("?").cast("int"), F.lit(10)
    ).cast("string")
    value = F.when(payload == F.col("value"), payload).otherwise(
        F.concat(payload, check_digit)
    )
    start = F.length("lead").cast("long")
    span = F.struct(
        "kind", start.alias("start"), (start + F.length("value")).alias("end")
    )
    spans = F.filter(F.array(span), lambda s: s["kind"].isNotNull())
    return samples.select(
        F.concat("lead", value, "ending").alias("text"), spans.alias("spans")
    )
