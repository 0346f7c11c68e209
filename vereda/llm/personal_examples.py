"""Generate training examples from an unlabelled corpus so that a tagger can generalize beyond the regex rules.

Some excerpts are weakly labelled by the rules. Others have a synthetic value injected: either PII in a
real-world format that the rules may miss, or a hard negative that resembles PII and is left unlabelled.
"""

import random
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vereda.llm.personal_patterns import KINDS, RULES, Span, has_card_length
from vereda.llm.text_blocks import texts

SAMPLE_DOCUMENTS = 4000
EXCERPT_CHARS = 64

# Format placeholders: ``#`` is a digit, ``W`` a word, ``T`` a top-level domain, ``N`` a number up to 255,
# ``H`` up to four hex digits and ``X`` eight hex digits.
PII_FORMATS = {
    "email": (
        *("W@W.T", "W.W@W.T", "W_W##@W.W.T", "W.##@W#.W.T", "W-W+W@W-W.T"),
        *(
            "W [at] W [dot] T",
            "W.W[at]W[dot]T",
            "W (at) W.T",
            "W.W(at)W(dot)T",
            "W @ W.T",
        ),
    ),
    "ip": ("N.N.N.N", "N.N.#.N", "N[.]N[.]N[.]N", "H:H:H:H:H:H:H:H", "H:H::H:H:H"),
    "card": (
        *(separator.join(["####"] * 4) for separator in ("", " ", "-", ".")),
        "#### ###### #####",
    ),
    "phone": (
        *("+# (###) ###-####", "+## ## #### ####", "+###########", "+##-###-###-####"),
        *(
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "0## #### ####",
            "0# ## ## ## ##",
        ),
    ),
}
HARD_NEGATIVE_FORMATS = (
    *(
        "#",
        "##",
        "###",
        "####",
        "######",
        "########",
        "#.#",
        "##.##",
        "##%",
        "$#,###.##",
        "#,###,###",
        "###.######",
    ),
    *(
        "20##-##-##",
        "##/##/20##",
        "##.##.19##",
        "##:##",
        "##:##:##",
        "19##-20##",
        "(19##)",
        "[##]",
        "##-##",
        "+##",
    ),
    *(
        "#.#.#",
        "v#.##.#",
        "W##",
        "@W",
        "W.T",
        "www.W.T",
        "https://W.T/W",
        "W_W",
        "W-W",
        "(W)",
        "[W]",
        "W at W",
        "W: W",
    ),
    *("X", "XXXX", '"XXXXX"', "X-H-H-H-XH", "W = ##", "# + ## = ##"),
)
_TOP_LEVEL_DOMAINS = ("com", "org", "net", "edu", "io", "de", "fr", "es", "mx", "co.uk")
_CONTEXT_TEMPLATES = (
    *[" {} "] * 5,
    " {}. ",
    " {}, ",
    " {}.\n",
    "\n{} ",
    " ({}) ",
    " <{}> ",
    ": {} ",
    ' "{}" ',
    " {}! ",
)

LABELLED_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"
_ARROW_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}
)
_ARROW_LABELLED_SCHEMA = pa.schema(
    {"text": pa.string(), "spans": pa.list_(_ARROW_SPAN_TYPE)}
)


def find_weak_label_spans(text: str) -> list[Span]:
    """Return non-overlapping pattern matches that are not adjacent to an alphanumeric character.

    Card numbers skip the Luhn check and only need a valid length, since a mistyped number still identifies its owner.
    """
    candidates = [
        Span(kind, *match.span())
        for kind, (name, rule) in enumerate(RULES.items())
        for match in rule.candidates(text)
        if (has_card_length if name == "card" else rule.is_valid)(match[0])
    ]
    spans = []
    for span in sorted(candidates, key=lambda span: (span.start, -span.end)):
        has_adjacent_alnum = (
            text[span.start - 1 : span.start].isalnum()
            or text[span.end : span.end + 1].isalnum()
        )
        if not has_adjacent_alnum and (not spans or spans[-1].end <= span.start):
            spans.append(span)
    return spans


def generate_fake_value(template: str, words: list[str], rng: random.Random) -> str:
    """Generate a random value by filling in the format placeholders in ``template``."""
    generators = {
        "#": lambda: str(rng.randrange(10)),
        "W": lambda: rng.choice(words),
        "T": lambda: rng.choice(_TOP_LEVEL_DOMAINS),
        "N": lambda: str(rng.randrange(256)),
        "H": lambda: f"{rng.getrandbits(rng.choice([8, 16, 16])):x}",
        "X": lambda: f"{rng.getrandbits(32):08x}",
    }
    value = "".join(
        generators[char]() if char in generators else char for char in template
    )
    return value.upper() if rng.random() < 0.1 else value


def _extract_excerpt(
    text: str, spans: list[Span], start: int, end: int, rng: random.Random
) -> dict:
    """Return a random excerpt around ``text[start:end]`` and the spans it contains, without splitting any span."""
    excerpt_start = max(
        0, start - rng.randint(0, max(0, EXCERPT_CHARS - (end - start)))
    )
    excerpt_end = max(end, excerpt_start + EXCERPT_CHARS)
    excerpt_start = max(
        [excerpt_start, *(span.end for span in spans if span.start < excerpt_start)]
    )
    excerpt_end = min(
        [excerpt_end, *(span.start for span in spans if span.end > excerpt_end)]
    )
    excerpt_spans = [
        (KINDS[kind], left - excerpt_start, right - excerpt_start)
        for kind, left, right in spans
        if excerpt_start <= left < excerpt_end
    ]
    return {"text": text[excerpt_start:excerpt_end], "spans": excerpt_spans}


def _inject_fake_value(text: str, rng: random.Random) -> dict:
    """Insert a synthetic value between two words of a text with no spans, and return an excerpt around it."""
    words = [
        *re.findall("[A-Za-z]{2,9}", text),
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)),
    ]
    kind = rng.choice([*KINDS, None, None, None])
    value = generate_fake_value(
        rng.choice(PII_FORMATS.get(kind, HARD_NEGATIVE_FORMATS)), words, rng
    )
    insert_pos = rng.choice(
        [0, len(text), *(match.start() for match in re.finditer(r"\s", text))]
    )
    prefix, suffix = rng.choice(_CONTEXT_TEMPLATES).split("{}")
    before = (text[:insert_pos] + prefix).lstrip()
    after = (suffix + text[insert_pos:].lstrip()).rstrip()
    start, end = len(before), len(before) + len(value)
    return _extract_excerpt(
        before + value + after,
        [Span(KINDS.index(kind), start, end)] if kind else [],
        start,
        end,
        rng,
    )


def _generate_examples(text: str, seed: int, count: int) -> Iterator[dict]:
    """Yield excerpts around up to ``count`` pattern matches and one number, then ``count`` more at random positions."""
    rng = random.Random(seed)
    spans = find_weak_label_spans(text)
    for span in rng.sample(spans, min(len(spans), count)):
        yield _extract_excerpt(text, spans, span.start, span.end, rng)
    if number_match := re.compile("[0-9]+").search(text, rng.randint(0, len(text))):
        yield _extract_excerpt(
            text, spans, number_match.start(), number_match.start() + 1, rng
        )
    for i in range(count):
        position = rng.randint(0, len(text))
        excerpt = _extract_excerpt(text, spans, position, position, rng)
        yield (
            excerpt
            if excerpt["spans"] or i % 4 == 3
            else _inject_fake_value(excerpt["text"], rng)
        )


def build_labelled_examples(
    docs: DataFrame, num_docs: int = SAMPLE_DOCUMENTS
) -> DataFrame:
    """Build rows of ``text`` and ``spans`` from up to ``num_docs`` document ids, sampled by hash for reproducibility.

    A smaller corpus yields more examples per document, and an empty corpus yields none.
    """
    corpus = texts(docs)
    id_hash = F.xxhash64("doc_id")
    sampled_hashes_df = (
        corpus.select(id_hash.alias("draw")).orderBy("draw").limit(num_docs)
    )
    max_hash, num_sampled = sampled_hashes_df.agg(F.max("draw"), F.count("*")).first()
    examples_per_doc = 4 * num_docs // max(num_sampled, 1)

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_examples = (
                _generate_examples(
                    row["text"].decode(errors="replace"), row["seed"], examples_per_doc
                )
                for row in batch.to_pylist()
            )
            yield pa.RecordBatch.from_pylist(
                [example for examples in doc_examples for example in examples],
                _ARROW_LABELLED_SCHEMA,
            )

    return (
        corpus.filter(id_hash <= F.lit(max_hash))
        .select("text", id_hash.alias("seed"))
        .mapInArrow(label_batches, LABELLED_SCHEMA)
    )
