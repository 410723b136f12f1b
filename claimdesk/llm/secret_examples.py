"""Generate synthetic training data for the secret tagger when a corpus has no labeled secrets.

Corpus excerpts provide examples of ordinary text. Random credentials are injected into them, along with
similar-looking non-secrets as hard negatives. Secrets already in an excerpt are labeled by the detection rules.
"""

import re
import string
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    explode,
    greatest,
    length,
    lit,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from claimdesk.llm.secret_rules import find_rule_matches
from claimdesk.llm.tasks import sanitized_text, with_text_results
from claimdesk.llm.training import sample_by_hash
from claimdesk.scratch import materialize

EXCERPT_CHARS = 160

# In a template, <kind n> expands to n random characters, <kind n m> to between n and m, and <word> to an excerpt word.
_PLACEHOLDER_PATTERN = re.compile(r"<(\w+)(?: (\d+))?(?: (\d+))?>")
_ALPHABETS = {
    "digit": string.digits,
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "upper": string.ascii_uppercase + string.digits,
    "alnum": string.ascii_letters + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
    "url64": string.ascii_letters + string.digits + "-_",
    "sign": "!#$%&*@",
}

# Well-known credential formats, recognizable without context.
_KEY_TEMPLATES = (
    "ghp_<alnum 36>",
    "glpat-<url64 20>",
    "sk-<alnum 32 48>",
    "sk_live_<alnum 24 32>",
    "xoxb-<digit 11 13>-<digit 11 13>-<alnum 24>",
    "AIza<url64 35>",
    "AKIA<upper 16>",
    "eyJ<url64 17 33>.eyJ<url64 20 60>.<url64 43>",
    "<base64 40 64>",
    "<base64 42>==",
    "<alnum 28 64>",
    "<hex 32 64>",
    "<HEX 32 64>",
)
# Strings that count as secrets only inside one of the assignment templates below.
_PASSWORD_TEMPLATES = (
    "<alnum 8 20>",
    "<word><digit 2 4>",
    "<Word><digit 1 4><sign 1><word>",
    "<hex 12 24>",
)
_ASSIGNMENT_TEMPLATES = (
    '{name} = "{secret}"',
    "{name} = '{secret}'",
    "{name}={secret}",
    "{name}: {secret}",
    '"{name}": "{secret}",',
    "export <WORD>_{name}={secret}",
    "--{name} {secret}",
    "the {name} is {secret}",
    "Authorization: Bearer {secret}",
    "<word>://<word>:{secret}@<word>.example.com/<word>",
)
_SECRET_NAMES = (
    "password",
    "passwd",
    "pwd",
    "passphrase",
    "secret",
    "token",
    "api_key",
    "apikey",
    "credential",
    "auth",
)
# Hard negatives: harmless strings that resemble secrets or their surrounding context.
_NEGATIVE_TEMPLATES = (
    "<word>.<digit 2>@<word><digit 1>.example.com",
    "+1 (<digit 3>) 555-<digit 4>",
    "<digit 1 3>.<digit 1 3>.<digit 1 3>.<digit 1 3>",
    "<digit 6 19>",
    "<digit 4>-<digit 2>-<digit 2>T<digit 2>:<digit 2>:<digit 2>Z",
    "<hex 8>-<hex 4>-<hex 4>-<hex 4>-<hex 12>",
    "commit <hex 7 10>",
    "<WORD>-<WORD> <digit 1>.<digit 1 2>.",
    "https://<word>.example.org:<digit 4>/<word>/<word><digit 1 4>?id=<digit 3 8>",
    "/<word>/<word>_<digit 2>/<word>.txt",
    "<word><Word><Word><Word>(<word>, <digit 1 3>)",
    "<WORD>_<WORD>=<digit 1 6>",
    '<word> = "<word>"',
    '"<word>": "<word><digit 1 3>",',
    "<word>: <word><digit 2 4>",
    "<upper 4 8>",
    "{name} <word> <word>",
    "the {name} is <word>",
    "{name} = None",
    "<WORD><sign 2> <WORD><WORD><sign 2> <WORD><WORD><WORD><sign 1 3>",
    "<word><word><word><word><sign 3> | <word><sign 3> |",
)


def generate_synthetic_examples(
    documents: DataFrame, max_excerpts: int = 2_000, variants: int = 4
) -> DataFrame:
    """Generate ``variants`` labeled examples (``text``, ``secrets``) for each of up to ``max_excerpts`` excerpts.

    Excerpts come from the texts with the lowest hashes, which also seed every random choice, so the result is
    deterministic. A small corpus gets more variants per excerpt, and an empty corpus yields no examples.
    """
    texts = documents.select(sanitized_text().alias("text")).withColumn(
        "draw", xxhash64("text")
    )
    start = (
        pmod("draw", greatest(length("text") - EXCERPT_CHARS, lit(1))).cast("int") + 1
    )
    excerpts = texts.select(
        "draw", substring("text", start, EXCERPT_CHARS).alias("text")
    )
    sampled = materialize(sample_by_hash(excerpts, max_excerpts))
    variants_per_excerpt = variants * max_excerpts // max(sampled.count(), 1)
    excerpt_variants = sampled.select(
        "text",
        "draw",
        explode(sequence(lit(1), lit(variants_per_excerpt))).alias("variant"),
    )

    def generate_batch(excerpt_texts: pa.Array, seeds: pa.Array) -> list:
        return list(
            zip(
                *map(
                    _generate_example,
                    excerpt_texts.to_pylist(),
                    map(Random, seeds.to_pylist()),
                )
            )
        )

    schema = "text string, secrets array<struct<start: bigint, end: bigint>>"
    return with_text_results(
        excerpt_variants, generate_batch, schema, xxhash64("draw", "variant")
    ).select("text", "secrets")


def _generate_example(
    excerpt: str, random: Random
) -> tuple[str, list[tuple[int, int]]]:
    words = re.findall(r"\b[^\W\d_]{1,16}\b", excerpt) or ["sample"]

    def fill_placeholder(placeholder: re.Match) -> str:
        kind, min_len, max_len = placeholder.groups()
        if kind in _ALPHABETS:
            return "".join(
                random.choices(
                    _ALPHABETS[kind],
                    k=random.randint(int(min_len), int(max_len or min_len)),
                )
            )
        return {"word": str.lower, "Word": str.capitalize, "WORD": str.upper}[kind](
            random.choice(words)
        )

    def render_random_template(templates: tuple[str, ...]) -> str:
        return _PLACEHOLDER_PATTERN.sub(
            fill_placeholder, random.choice(templates)
        ).replace("{name}", random.choice(_SECRET_NAMES))

    context = render_random_template(
        random.choice(
            [
                _ASSIGNMENT_TEMPLATES,
                _ASSIGNMENT_TEMPLATES,
                ("{secret}",),
                _NEGATIVE_TEMPLATES,
            ]
        )
    )
    prefix, has_secret, suffix = context.partition("{secret}")
    secret = (
        render_random_template(
            random.choice([_KEY_TEMPLATES, _PASSWORD_TEMPLATES])
            if prefix
            else _KEY_TEMPLATES
        )
        if has_secret
        else ""
    )
    insert_pos = random.choice(
        [0, *(space.end() for space in re.finditer(r"\s", excerpt))]
    )
    leading_text = excerpt[:insert_pos] + prefix
    text = f"{leading_text}{secret}{suffix}{random.choice([' ', ' ', '. ', ', '])}{excerpt[insert_pos:]} {render_random_template(_NEGATIVE_TEMPLATES)}"
    start = len(leading_text)
    end = len(leading_text) + len(secret)
    rule_spans = {
        (match_start, match_end)
        for _, match_start, match_end in find_rule_matches(text)
        if match_end <= start or match_start >= end
    }
    return text, sorted(rule_spans | {(start, end)} if secret else rule_spans)
