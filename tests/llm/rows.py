"""Small document tables built for the tests; all texts are made up."""

import random

SCHEMA = "source string, doc_id bigint, text string, label int, score string, quality string"
WORDS = "the of river stone and light under window to carry paper is slowly green with morning on table for bridge märchen été".split()


def prose(seed: int, words: int, per_line: int = 12) -> str:
    draw = random.Random(seed)
    picked = [draw.choice(WORDS) + draw.choice(["", "", str(draw.randrange(99))]) for _ in range(words)]
    return "\n".join(" ".join(picked[i : i + per_line]) for i in range(0, words, per_line))


def edited(text: str, seed: int, edits: int) -> str:
    draw, words = random.Random(seed), text.split(" ")
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
    return " ".join(words)


def texts() -> dict[int, str | None]:
    """Plain, empty, null, blank, very long, copied and nearly copied texts, by id."""
    base, shared = prose(1, 160), "This line of more than forty letters is found in many documents."
    odd = [None, "", " ", "\n\n", "one", "Two words", "a\tb\x0b c  d   e \r\n", "x" * 5000, "日本 語 " * 30, "<|endoftext|> plain", "A" * 39 + "\n" + "a" * 40]
    out = [*odd, *[base] * 6, *(edited(base, i, i // 2) for i in range(24)), *(prose(i, 20 * i + 3) for i in range(2, 14)), prose(99, 9000)]
    out += [f"{shared.upper() if i % 2 else shared}  \n{prose(200 + i, 60)}\n{shared}" for i in range(7)]
    return {7 * i - 20: text for i, text in enumerate(out)}


def table(spark, repeat: bool = False):
    """The texts with extra columns whose names the operators use themselves."""
    rows = [("s", i, text, 3, "own", "own") for i, text in texts().items()]
    return spark.createDataFrame(rows + rows[:3] * repeat, SCHEMA).repartition(3)


def lower(text: str | None) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
