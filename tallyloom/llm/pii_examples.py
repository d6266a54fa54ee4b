"""Synthetic labelled sentences for bootstrapping ``fit_tagger``. All values are randomly generated.

Add labelled rows from your own corpus to train the tagger on more formats and kinds of PII.
"""

import re
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits, punctuation

from pyspark.sql import DataFrame, SparkSession

from tallyloom.llm.pii_tagger import Span
from tallyloom.llm.word_shapes import CUE_WORDS

EXAMPLE_SCHEMA = "text string, spans array<struct<kind:string, start:int, end:int>>"

# In a template, {d3} expands to three characters from alphabet d, and {d1-3} to one to three.
ALPHABETS = {
    "d": digits,
    "a": ascii_lowercase,
    "A": ascii_uppercase,
    "h": digits + "abcdef",
    "K": ascii_uppercase + digits,
    "m": ascii_letters + digits,
    "r": "-",
    "p": punctuation,
}

# Templates by PII kind. < and > delimit the labelled value; the rest is typical context.
PII_FORMATS = {
    "email": [
        "<{a2-9}@{a3-9}.com>",
        "<{a2-9}.{a2-9}@{a3-9}.org>",
        "<{a2-12}.{d1-3}@{a3-6}{d1}.{a4-8}.com>",
        "<{a2-7}_{a2-6}{d2}@{a2-6}-{a3-7}.{a2}>",
        "<{a3-9} [at] {a3-9} [dot] com>",
        "<{a3-9}.{a3-9} [at] {a3-9} [dot] org>",
        "<{a3-9}(at){a3-9}.net>",
    ],
    "ip": ["<{d1-3}.{d1-3}.{d1-3}.{d1-3}>", "ip <{d2-3}.{d1-3}.{d1-3}.{d1-3}>"],
    "card": [
        "<{d16}>",
        "card <{d15}>",
        "<{d4} {d4} {d4} {d4}>",
        "<{d4}-{d4}-{d4}-{d4}>",
    ],
    "phone": [
        "<+{d1} ({d3}) {d3}-{d4}>",
        "<+{d2} {d2-3} {d3-4} {d4}>",
        "<+{d10-12}>",
        "<({d3}) {d3}-{d4}>",
        "<{d3}-{d3}-{d4}>",
        "call <{d3}.{d3}.{d4}>",
        "tel: <{d3-4} {d6-7}>",
    ],
    "ssn": ["<{d3}-{d2}-{d4}>", "SSN: <{d3}-{d2}-{d4}>"],
    "secret": [
        "password=<{h8-15}{d1}{h3-4}>",
        "password: <{m6-14}{d1}>",
        "password: <{a2-7}{d1}{a1-6}{d1-3}>",
        "pwd=<{a4-12}{d1-4}>",
        "secret=<{m16-32}{d1}>",
        'token = "<{d1}{h31-39}>"',
        '"token": "<{m24-40}{d1}>"',
        'api_key = "<{m24-40}{d1}>"',
        "Bearer <{m24-40}{d1}>",
        "<{A4}{K7}{d1}{K8}>",
    ],
}

# Negative example templates, separated by two spaces. {w} expands to a word, possibly a cue word.
NON_PII_FORMATS = {
    "numbers": r"""{d1-4}  {d5-14}  {d17-24}  {d1-3}.{d1-4}  {d1-2}.{d14-17}  -{d1}.{d15-16}e-{d2}
        version {d1}.{d1}  version {d1}  v{d1}.{d1-2}.{d1}  {d1}.{d1-2}.{d1-2}  {d4}-{d2}-{d2}
        {d1-2}/{d1-2}/{d4}  {d2}.{d2}.{d4}  {d2}-{d2}-{d4}  {d2}:{d2}  {d2}:{d2}:{d2} +{d4}
        ${d1-3}.{d2}  {d1-2}%  {d1-3},{d3},{d3}  {d1-3} {d3} {d3}  {d1-3}.{d3}.{d3}  ({d3-4})
        {d4}-{d4}  {d1-3}-{d2-4}  +{d1-4}  {d1-4}+{d1-4}  ({d3}) {d1-4}  {d3}-{d1}-{d2}-{d6}-{d1}
        {d1-4} {d1-4}  {d1-4} {d1-4} {d1-4}  {d3-4} {d5-8}  {d1}.{d1}.{d3}.{d6}.{d1}.{d1-2}
        {d15}  "{d15}"  {w} = {d15}  {d13-20}, {d15}  {d1}.{d16}  -{d1}.{d16}  |{d1}.{d16}|
        [{d1}.{d16}, {d1-2}.{d16}]""",
    "prose": r"""{A2}-{A2} {d1}.{d1}  {a2-4}{d1-2}  "{a3-14}"  ({w})  {w}-{w}  {w}-{w}-{w}
        {a3-7}'{a1}  @{a4-9}  www.{a4-9}.com  {a3-9}.org  {a3-9}.{a3-9}.net  {a1}.{a1}.
        https://{a3-8}.org/{a3-8}  {A3-26}  {a12-34}  {A1}{a12-34}  {A2-24}!!  {a2-9}.###
        {a2-9},***  {a2-9}%%%  {a2-9}&&&  {a2-9}...  {w} [{w}] {w}  {w} [{d1-2}]  {w}({a1-2})""",
    "code": r"""{w}_{w}  {w}_{w}_{w}  __{w}__  _{w}  {w}.{w}  {w}.{w}.{w}  {w}.{w}_{w}({w})
        {w}.__{w}__({w}, {w})  {w}({w}).{w}  {w}[{w}]  {w}[{d1}:{d1-2}]  {w} = {d1-4}  {w}={w}
        {w} = "{w}"  {w} = {a3-9}{d1-3}.{w}({w})  {w}: {w}  {w}({a3-12}{d1-2})  {a2-9}{d1}{a3-12}
        {A2-9}_{A2-9}{d1-3}  {A1}{a3-9}{d1-3}{A1}{a3-12}  {A4-12}{d1-4}  @{w}.{w}  @{w}_{w}({w})
        {w} @ {w}  0x{h2-16}  {h8}-{h4}-{h4}-{h4}-{h12}  {a3-8} {h32-64}  {a3-8} = "{h16-64}"
        "{a3-8}": "{m8-40}"  {a2-8}={m6-32}  {a3-8}: {m6-16}  {m21-76}  /{w}/{w}-{d1}.{d1}/{w}.{a2-3}
        --{w}-{w}  {w}->{w}  {w}::{w}  \x{h2}\x{h2}  key={a3-9}{d1-2}  {p1-6}  {w}{p1-3}{w}
        {w}.{w}.{w}({w}.{w}({w}))  {w}({w}.{w}.{w})  {w}_{a3-6}{d1-4}.{w}  {w} == {A3-8}{d1-3}
        {w} = "{d1}.{d1-2}.{d1-2}"  "{m6-24}"  {w}_{m6-24}  {m8-30}+{m8-30}/{m8-30}
        "{h6-20}"  "{h21-64}"  {w}(), "{h24-40}"  {w}("{h6-40}")  0x{K6-16}  {d2}:{h6-12}  {h6-20}
        \x{h2}{m8-24}\x{h2}  \x{h2}\x{h2}{m20-40}  {w}.{m16-40}  {w}/{m16-40}  {m16-40}{d1}""",
    "tables and markup": r"""+{r3-12}+{r3-12}+  |{r3-6}|{r3-6}|  {r2-20}  | {d1-4} | {d1-4} |
        | {w} | {d1-3}.{d2} |  <{w}>{w}</{w}>  <{w} {w}="{w}-{d1-2}">  [{w}]({w}.{a2-4})  **{w}**
        `{w}_{w}`  ## {w}  &{w};  #{h6}  \{w}[{w}]  {d1-4},{d1-4},{d1-4}  {d1}.{d1}. {w}""",
}

# Word separators and their sampling weights.
SEPARATOR_WEIGHTS = {
    " ": 40,
    ", ": 4,
    ". ": 4,
    ".\n": 2,
    "\n": 1,
    "\n    ": 1,
    "! ": 1,
    " | ": 1,
    ": ": 1,
}

# Wrappers for labelled values and their sampling weights.
WRAPPER_WEIGHTS = {
    "%s": 24,
    **dict.fromkeys('(%s) "%s" <td>%s</td> **%s** |%s| ,%s, %s!! %s###'.split(), 1),
}


def generate_example_rows(count: int, seed: int) -> list[tuple[str, list[Span]]]:
    """Generate lines of words, code and markup that mix every kind of PII with hard negatives."""
    rng = Random(seed)
    positives = [
        (kind, fmt) for kind, formats in PII_FORMATS.items() for fmt in formats
    ]
    negatives = [
        fmt
        for formats in NON_PII_FORMATS.values()
        for fmt in re.split(r"\s{2,}", formats)
    ]

    def sample_chars(match: re.Match) -> str:
        length = rng.randint(int(match[2]), int(match[3] or match[2]))
        return "".join(rng.choices(ALPHABETS[match[1]], k=length))

    def sample_word_template(_: re.Match) -> str:
        return sample_weighted(
            {"{a1-4}": 10, "{a3-11}": 10, "{A1}{a1-9}": 4, rng.choice(CUE_WORDS): 3}
        )

    def render_template(fmt: str) -> str:
        return re.sub(
            r"\{(\w)(\d+)(?:-(\d+))?\}",
            sample_chars,
            re.sub(r"\{w\}", sample_word_template, fmt),
        )

    def sample_weighted(weights: dict[str, int]) -> str:
        return rng.choices(list(weights), weights.values())[0]

    def generate_word() -> str:
        word = render_template(rng.choice(["{w}", rng.choice(negatives)]))
        return (
            sample_weighted(SEPARATOR_WEIGHTS).join([word] * 9)
            if rng.random() < 0.01
            else word
        )

    def generate_filler(max_words: int) -> str:
        return "".join(
            generate_word() + sample_weighted(SEPARATOR_WEIGHTS)
            for _ in range(rng.randint(0, max_words))
        )

    rows = []
    for _ in range(count):
        text, spans = generate_filler(6), []
        for kind, fmt in rng.choices(positives, k=rng.choice([0, 1, 1, 2])):
            prefix, value, suffix = map(render_template, re.split("[<>]", fmt))
            opening, closing = sample_weighted(WRAPPER_WEIGHTS).split("%s")
            text += opening + prefix
            spans.append(Span(kind, len(text), len(text + value)))
            text += (
                value
                + suffix
                + closing
                + sample_weighted(SEPARATOR_WEIGHTS)
                + generate_filler(5)
            )
        text = text.rstrip()
        rows.append((text.upper() if rng.random() < 0.08 else text, spans))
    return rows


def create_synthetic_examples(
    spark: SparkSession, count: int = 4000, seed: int = 0
) -> DataFrame:
    """Return synthetic labelled sentences as a DataFrame (text, spans)."""
    return spark.createDataFrame(generate_example_rows(count, seed), EXAMPLE_SCHEMA)
