"""Training examples for the PII tagger, built from labelled texts or an unlabelled corpus."""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from random import Random

from pyspark.sql import DataFrame, Row

from vectormill.functions.draws import DEFAULT_SEED, uniform
from vectormill.llm.tagger import EXAMPLE_LENGTH, Example, Span
from vectormill.llm.training import sample_distinct_rows

MAX_EXAMPLES = 8000

# Synthetic value templates. "~" is a word, "#" a digit, "^" a hex digit and "`" a letter or digit.
IDENTIFIERS = {
    "email": (
        "~@~.com",
        "~.~@~.org",
        "~.##@~#.~.com",
        "~_~#@~-~.net",
        "~+~@~.~.de",
        "~.#@~.~.~",
        "~[at]~[dot]com",
        "~.~(at)~.org",
    ),
    "ip": (
        "1##.##.1##.##",
        "##.2##.#.1##",
        "#.##.##.##",
        "2##.1##.2##.#",
        "##.##.1##.2##",
        "^^^^:^^^:^^^^:^:^^^^:^^^^:^^:^^^^",
        "^^^^:^^^::^^^^:^^^^",
    ),
    "card": (
        "#" * 16,
        "#" * 16,
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "+#-###-###-####",
        "(###) ###-####",
        "###-###-####",
    ),
    "secret": ("^" * 40, "^" * 32, "`" * 36, "key_" + "`" * 28),
}

# Templates for values that resemble identifiers but are not PII.
HARD_NEGATIVES = (
    "19##",
    "20##-##-##",
    "##/##/####",
    "##.##.####",
    "##:##",
    "#.#",
    "#.#.",
    "v#.##.#",
    "$##.##",
    "#,###,###",
    "##%",
    "(####)",
    "####-####",
    "#####",
    "#",
    "##",
    "+##",
    "# + # = ##",
    "[##]",
    "@~",
    "~_~",
    "~#",
    "~.~",
    "~-~ #.#.",
    "www.~.com",
    "https://~.org/~/##",
    "~~~~",
    '~ = "~"',
    "(~)",
    "~: ~",
    "~... ~?!",
    "~ | ~",
    "~*** ~%%% ~&&&",
    "<~>",
    "~'s",
    "----------",
    "~ @ ##",
)

# (prefix, suffix) pairs that surround an inserted value, weighted towards plain spaces.
PUNCTUATION_CONTEXTS = (
    (" ", ". "),
    (" ", ", "),
    (" ", "!! "),
    ("\n", "\n"),
    (" (", ") "),
)
CONTEXTS = (*[(" ", " ")] * 6, *PUNCTUATION_CONTEXTS)
SECRET_CONTEXTS = (
    (' token = "', '" '),
    (" key: ", "\n"),
    (" secret='", "' "),
    (" ", " "),
)

# Corpus passages that match this pattern may already contain unlabelled PII.
POSSIBLE_PII = re.compile(r"@|(?:[0-9].{0,3}){3}")


def labelled_examples(
    labelled_df: DataFrame, max_examples: int = MAX_EXAMPLES, seed: int = DEFAULT_SEED
) -> list[Example]:
    """Sample up to `max_examples` windows from (text, spans) rows with (kind, start, end) spans.

    Null texts produce no windows, and null spans are treated as empty.
    """
    overlapping = "filter(spans, s -> s.start < at + length(passage) AND s.end > at)"
    clipped = "s -> struct(s.kind, greatest(s.start - at, 0), least(s.end - at, length(passage)))"
    columns = ["passage", f"transform({overlapping}, {clipped}) AS spans"]
    rows = _sample_windows(
        labelled_df.select("text", "spans"), columns, max_examples, seed
    )
    return [
        Example(row.passage, [Span(*span) for span in row.spans or []]) for row in rows
    ]


def synthetic_examples(
    docs: DataFrame, n_examples: int = MAX_EXAMPLES, seed: int = DEFAULT_SEED
) -> list[Example]:
    """Insert synthetic identifiers and hard negatives into up to `n_examples` sampled passages.

    The passages represent the corpus's non-PII text. Random words are used if there are none.
    """
    rng = Random(seed)
    rows = _sample_windows(docs.select("text"), ["passage"], n_examples, seed)
    passages = [row.passage for row in rows if not POSSIBLE_PII.search(row.passage)]
    passages += [_fill_template("~ " * 30, rng) for _ in range(1 + n_examples // 20)]
    return [_synthesize_example(passages, rng) for _ in range(n_examples)]


def _sample_windows(
    docs: DataFrame, columns: Sequence[str], limit: int, seed: int
) -> list[Row]:
    """Sample texts, then their windows. `columns` may reference `passage` and its offset `at`."""
    n_texts, n_windows = docs.selectExpr(
        "count(text)", f"sum(octet_length(text) div {EXAMPLE_LENGTH} + 1)"
    ).first()
    text_fraction = min(1, limit / max(1, n_texts))
    texts = docs.filter(uniform(seed, "text") < text_fraction)
    passages_expr = f"regexp_extract_all(text, '(?s).{{1,{EXAMPLE_LENGTH}}}', 0)"
    exploded = texts.selectExpr(
        "*", f"posexplode({passages_expr}) AS (number, passage)"
    )
    windows = exploded.selectExpr("*", f"number * {EXAMPLE_LENGTH} AS at").selectExpr(
        *columns
    )
    sample = sample_distinct_rows(
        windows, limit / (text_fraction * (n_windows or 1)), seed + 1
    )
    return sample.orderBy("draw").limit(limit).collect()


def _synthesize_example(passages: Sequence[str], rng: Random) -> Example:
    """Insert up to two values into a passage, sometimes truncating it to simulate end of text."""
    words = rng.choice(passages).split(" ")
    text = ""
    spans = []
    for _ in range(rng.choice((0, 1, 1, 2, 2))):
        kind = rng.choice([*IDENTIFIERS, None, None])
        value = _fill_template(
            rng.choice(IDENTIFIERS[kind] if kind else HARD_NEGATIVES), rng
        )
        prefix, suffix = rng.choice(SECRET_CONTEXTS if kind == "secret" else CONTEXTS)
        if rng.random() < 0.1:
            suffix = suffix.rstrip() + rng.choice("#$%&*") * 3 + " "
        n_words = rng.randrange(7)
        head = (
            (text + " ".join(words[:n_words]) + prefix).replace("  ", " ")
            if n_words
            else text
        )
        if len(head + value + suffix) <= EXAMPLE_LENGTH and head.startswith(text):
            spans += [Span(kind, len(head), len(head + value))] if kind else []
            text = head + value + suffix
            words = words[n_words:]
    tail = (
        " ".join(words) if rng.random() < 0.85 else " ".join(words[: rng.randrange(3)])
    )
    text = (text + tail)[:EXAMPLE_LENGTH].rstrip()
    return Example(
        text.upper() if text.isascii() and rng.random() < 0.1 else text, spans
    )


def _fill_template(template: str, rng: Random) -> str:
    def fill_placeholder(match: re.Match) -> str:
        if match.group() == "~":
            letters = rng.choices(
                string.ascii_lowercase + "aeinrt", k=rng.randint(2, 11)
            )
            return "".join(letters)
        alphabets = {"#": string.digits, "^": "0123456789abcdef"}
        return rng.choice(
            alphabets.get(match.group(), string.ascii_letters + 2 * string.digits)
        )

    return re.sub("[~#^`]", fill_placeholder, template)
