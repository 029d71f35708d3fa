"""Generate a small synthetic training set for the tagger when no hand-labelled data exists.

Corpus passages are labelled with the regex patterns, then synthetic values are inserted between
words: PII in formats the patterns miss, and hard negatives that resemble PII. The tagger learns
context from the corpus itself and needs no real PII to learn a format.
"""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, when, xxhash64

from reelsift.llm.batches import sanitize_text
from reelsift.llm.frames import hash_sample
from reelsift.llm.pii.patterns import Span, find_pattern_spans
from reelsift.runtime import create_local_table

EXAMPLE_SCHEMA = (
    "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
)

# Templates by PII kind; None holds the hard negatives. Placeholders: "#" is a digit, "&" a digit
# from 2 to 9, "^" a number from 0 to 255 and "*" a word.
VALUE_TEMPLATES = {
    "email": [
        *["*@*.com", "*.*@*.*.org", "*_*##@*.net", "* @ *.com", "*.*@* dot com"],
        *[
            "* at * dot com",
            "* dot * at * dot org",
            "*.* at * dot net",
            "* AT * DOT edu",
        ],
        *[
            "* [at] * [dot] com",
            "*[at]*[dot]org",
            "* (at) * (dot) net",
            "*.##(at)*(dot)com",
        ],
    ],
    "ip": [
        "^.^.^.^",
        "^[.]^[.]^[.]^",
        "^.^.^[.]^",
        "^(.)^(.)^(.)^",
        "^ dot ^ dot ^ dot ^",
    ],
    "card": [
        *["4###############", "5### #### #### ####", "4###-####-####-####"],
        *["5###.####.####.####", "37## ###### #####", "4### - #### - #### - ####"],
    ],
    "phone": [
        *["+1 (###) ###-####", "+44 ## #### ####", "+49 ### #######", "+33#########"],
        *[
            "(&##) ###-####",
            "(&##)###-####",
            "&##-###-####",
            "&##.###.####",
            "1-&##-###-####",
        ],
        *["0&# #### ####", "0& ## ## ## ##", "0&##/#######", "00&# ### ### ####"],
    ],
    None: [
        *[
            "20##-0&-1#",
            "1#/0&/19##",
            "1#.0&.20##",
            "20##-0&-2# 1#:3#:0#",
            "19##-20##",
            "19##",
        ],
        *[
            "$#,###.##",
            "&,###,###,###",
            "& ### ### ###",
            "&#.#%",
            "#.#########",
            "&##.######",
        ],
        *[
            "v#.#.##",
            "#.##.###",
            "&##.&##.9##.&##",
            "978-#-##-######-#",
            "0-###-#####-#",
        ],
        *[
            "&########",
            "&#########",
            "&###########",
            "^ ^ ^ ^ ^",
            "19## 19## 20##",
            "[&#]",
        ],
        *[
            "*-&###-####",
            "*#*##*####*",
            "at &:## *",
            "at * *",
            "* dot *",
            "@*",
            "*@*",
            "*.com",
        ],
        *["at the dot com *", "the dot com *", "at & on the dot"],
    ],
}
_FILLER_WORDS = (
    "please write to the office or call us at any time for more details".split()
)
_NAMES = "info mail office example sales ann lee Ann".split()
_CONTEXT_WORDS = 12


def labelled_examples(
    docs: DataFrame,
    text: str = "text",
    examples: int = 6_000,
    sample_size: int = 500,
    max_chars: int = 20_000,
    seed: int = 0,
) -> DataFrame:
    """Generate `examples` rows of (text, spans) for `SpanTagger.fit`.

    Context comes from a deterministic sample of up to `sample_size` texts of at most `max_chars`
    characters, plus a built-in sentence, so even an empty DataFrame produces examples.
    """
    texts_df = docs.select(sanitize_text(text).alias("text"))
    short_text = when(length("text") <= max_chars, col("text")).alias("short")
    keyed_df = texts_df.select(xxhash64("text").alias("key"), short_text)
    sample = hash_sample(keyed_df, ["key"], sample_size).collect()
    passages = [
        _FILLER_WORDS,
        *filter(None, ((row.short or "").split() for row in sample)),
    ]

    rng = random.Random(seed)
    rows = (_generate_example(rng, rng.choice(passages)) for _ in range(examples))
    return create_local_table(docs.sparkSession, rows, EXAMPLE_SCHEMA)


def generate_synthetic_value(rng: random.Random, template: str) -> str:
    """Fill the placeholders of a `VALUE_TEMPLATES` entry with random values."""

    def fill_placeholder(placeholder: re.Match) -> str:
        if placeholder[0] == "*":
            return rng.choice(_NAMES)
        return str(
            rng.randint(*{"#": (0, 9), "&": (2, 9), "^": (0, 255)}[placeholder[0]])
        )

    return re.sub(r"[#&^*]", fill_placeholder, template)


def _generate_example(rng: random.Random, words: list[str]) -> tuple[str, list[Span]]:
    insert_index = rng.randint(0, len(words))
    before = words[max(insert_index - rng.randint(0, _CONTEXT_WORDS), 0) : insert_index]
    after = words[insert_index : insert_index + rng.randint(0, _CONTEXT_WORDS)]
    prefix, suffix = rng.choice([("", "")] * 5 + [("", "."), ("", ","), ("<", ">")])
    left = " ".join([*before, prefix])
    right = " ".join([suffix, *after])

    kind = rng.choice([*VALUE_TEMPLATES, None, None])
    value = generate_synthetic_value(rng, rng.choice(VALUE_TEMPLATES[kind]))
    end = len(left) + len(value)
    spans = find_pattern_spans(left) + ([Span(kind, len(left), end)] if kind else [])
    spans += [
        Span(span.kind, end + span.start, end + span.end)
        for span in find_pattern_spans(right)
    ]
    return left + value + right, spans
