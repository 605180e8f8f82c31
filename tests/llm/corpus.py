"""Small test corpora. All text is synthetic."""

import random
import re

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally, and names that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "key load node row group label range bytes host line size found document a.b"
).split()


def prose(seed: int, n_words: int) -> str:
    """Generate random words from a vocabulary large enough that different seeds share no phrases."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("ghlmnorstuvz", k=5)) for _ in range(n_words))


def replace_words(text: str, *positions: int, tag: str = "other") -> str:
    words = text.split()
    for position in positions:
        words[position] = f"{tag}{position}"
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_ROWS = [
    (1, prose(1, 40), "en", "a"),
    (1, prose(1, 40), "en", "a"),
    (2, prose(1, 40), "en", "b"),
    (3, None, None, None),
    (4, "", "en", "a"),
    (5, " \t\n\r\x0b\x0c ", "en", None),
    (6, "Straße İstanbul 日本語 😀 a\u00a0b ▁ \x00 <|endoftext|>", None, "a"),
    (7, prose(2, 60_000), "en", "a"),
    (8, "x" * 20_000, "en", "a"),
    (9, prose(3, 30), "fr", "b"),
    (9, prose(4, 30), "fr", "b"),
    (None, prose(5, 30), "de", "b"),
    (-(2**63), "one", "de", "b"),
    (2**63 - 1, "ONE", "de", "b"),
]
