"""Small test corpora. All texts, names, addresses, numbers and keys are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import strategies as st

from moodwire.frames import to_arrow_table, create_small_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"
ITEM_SCHEMA = "item_id bigint, text string"
LABEL_SCHEMA = "doc_id bigint, quality int"
# Extra columns whose names collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = """result _result row Kept ids n_tokens n_words spans hits items shard slot payload
version group weight label component_id listed_id words shingles start text_key _position""".split()

FRAGMENTS = [
    *(
        "a",
        "A",
        "b",
        "the",
        "ing",
        "aaaaaaa",
        "é",
        "É",
        "ß",
        "日本",
        "😀",
        "𠀀",
        "1",
        "23",
        "'s",
        ".",
    ),
    *(
        " ",
        "  ",
        " " * 17,
        "\n",
        "\t",
        "\r",
        "\v",
        "\x00",
        "\x1c",
        "\x85",
        "\xa0",
        " ",
        "▁",
    ),
    *("<s>", "</s>", "<unk>", "<0x41>", "<|endoftext|>", "�", "#", "|", "-"),
]
edge_case_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join)


def prose(seed: int, size: int = 120) -> str:
    """Generate deterministic sentences totalling ``size`` synthetic words."""
    rng = random.Random(seed)

    def generate_word(position: int) -> str:
        syllables = "ba ce di fo gu ha ji ko lu mé na pe qui ro su ta ve wo".split()
        word = "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        return {0: word.title(), 10: word + rng.choice([".", ".\n"])}.get(
            position, word
        )

    return " ".join(generate_word(position % 11) for position in range(size))


def replace_words(text: str, *positions: int, mark: object = "") -> str:
    """Replace the words at the given positions with ``new{mark}``."""
    return " ".join(
        f"new{mark}" if i in positions else w for i, w in enumerate(text.split(" "))
    )


ITEMS = [
    (10, prose(900, 30)),
    (9, "Short, short ITEM"),
    (9, prose(901, 12)),
    (None, prose(902, 10)),
    (11, None),
    (12, "?!"),
    (13, prose(900, 30)),
]
DOCUMENTS = [
    *((100 + n, prose(n)) for n in range(30)),
    (0, None),
    (1, ""),
    (2, " \n\t "),
    (3, "".join(FRAGMENTS)),
    (4, prose(50, 30_000)),
    (5, "x" * 5_000 + " " * 20_000 + "😀" * 9_000),
    (6, prose(0)),
    (7, prose(0).swapcase().replace("É", "é").replace(" ", "\t")),
    (8, replace_words(prose(1), 60)),
    (9, f"{prose(51)} {prose(900, 30).title()} {prose(52)} short-short item"),
    (10, prose(902, 10)),
    (
        11,
        f"{prose(53)} é😀 jo.e@mail.example.org 10.0.0.256 192.0.2.7 +1 (555) 010-0199",
    ),
    (12, f"{prose(54)} 4111 1111 1111 1111\nReleased under the MIT License."),
    (13, "Two words"),
    (14, "two WORDS"),
    (15, " ".join(f"{word}###" for word in prose(55).split())),
    (16, "same line\n" * 40),
    *[(17, prose(56))] * 3,
    (18, prose(57)),
    (18, prose(58)),
    (None, prose(0)),
    (None, None),
    (-(2**63), prose(59)),
    (2**63 - 1, prose(59)),
]
LABELS = [
    *((100 + n, 1) for n in range(30)),
    (15, 0),
    (15, 1),
    (4, None),
    (None, 0),
    (999, 0),
]


def documents(spark, texts):
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return create_small_df(spark, list(enumerate(texts)), DOCUMENT_SCHEMA)


def write_corpus(data_dir: Path, docs, items, labels) -> str:
    docs_with_length = [
        (doc_id, text, len(text) if text else None) for doc_id, text in docs
    ]
    table = to_arrow_table(docs_with_length, f"{DOCUMENT_SCHEMA}, n_chars bigint")
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(docs), pa.string()))
    table = table.append_column("source", pa.nulls(len(docs), pa.string()))
    pq.write_table(table, data_dir / "documents.parquet")
    pq.write_table(to_arrow_table(items, ITEM_SCHEMA), data_dir / "benchmark.parquet")
    pq.write_table(to_arrow_table(labels, LABEL_SCHEMA), data_dir / "labels.parquet")
    return str(data_dir)


def table_rows(
    data_dir: str, name: str = "documents", columns=("doc_id", "text")
) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))
