"""Token ids for batches of text, from a tokenizer file.

A byte-level BPE never merges across the start of a " word" unit, so a batch is
split at single spaces, each distinct unit is encoded once, and the units' ids
are put together with numpy. Texts with longer runs of white space, where that
does not hold, are encoded whole, and so is everything for other kinds of file.
"""

from __future__ import annotations

import json
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The split pattern of byte-level BPE files that use the default one.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BLANKS = r"[\s\x0b\x{85}\p{Z}]"
_WIDE_BLANK = rf"{_BLANKS} ({_BLANKS}|$)"
_BLANK_START = rf"^({_BLANKS}|$)"


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


@lru_cache(maxsize=2)
def load(path: str, content: str):
    """(encode, sizes, special): a function from text to ids; the bytes of each id if units may be encoded apart; added tokens.

    ``content`` is the file's text, read on the driver, as executors may not see its path.
    """
    spec = json.loads(content)
    model, split = spec["model"], spec.get("pre_tokenizer") or {}
    merges = [m.split(" ") if isinstance(m, str) else m for m in model.get("merges", [])]
    vocab = model.get("vocab", {})
    byte_level = (
        split.get("type") == "ByteLevel"
        and not split.get("add_prefix_space")
        and split.get("use_regex", True)
        and not spec.get("normalizer")
        and all(not t["lstrip"] and not t["rstrip"] for t in spec["added_tokens"])
        and all(vocab.get("".join(m)) == 256 + i for i, m in enumerate(merges))
    )
    if not byte_level:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(content)
        return (lambda text: tokenizer.encode(text, add_special_tokens=False).ids), None, []
    import tiktoken

    letters, special = _byte_letters(), {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): i for token, i in vocab.items() if token not in special}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, i in ranks.items():
        sizes[i] = len(token)
    coder = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
    return (lambda text: coder.encode(text, allowed_special="all")), sizes, list(special)


def encode(column: pa.Array, path: str, content: str) -> tuple[np.ndarray, np.ndarray]:
    """(ids, counts): the texts' ids end to end as uint32, and how many each text has. Null is empty."""
    coder, sizes, special = load(path, content)
    column = pc.fill_null(column.cast(pa.large_string()), "")
    whole = pa.array(np.full(len(column), sizes is None))
    if sizes is not None:
        whole = pc.match_substring_regex(column, _WIDE_BLANK)
        for token in special:
            whole = pc.or_(whole, pc.match_substring(column, token))
    units = pc.split_pattern(pc.if_else(whole, "", column), " ")
    first = units.offsets.to_numpy()[:-1]
    words = units.values.dictionary_encode()
    at = words.indices.to_numpy().astype(np.int64)
    # A text's first unit has no space before it, so it is looked up apart.
    heads = pc.if_else(whole, column, pc.list_element(units, 0)).to_pylist() if len(column) else []
    flat, begin, size = _encode_units(words.dictionary, coder, sizes)
    own = [coder(head) for head in heads]
    at[first] = len(size) + np.arange(len(own))
    more = np.fromiter(map(len, own), np.int64, len(own))
    begin = np.concatenate([begin, len(flat) + np.cumsum(more) - more])
    size = np.concatenate([size, more])
    flat = np.concatenate([flat, np.fromiter(chain.from_iterable(own), np.uint32)])
    length = size[at]
    end = np.cumsum(length)
    source = np.repeat(begin[at] - end + length, length)
    source += np.arange(len(source))
    return flat[source], np.add.reduceat(length, first) if len(first) else length


def _encode_units(units: pa.Array, coder, sizes: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, and each unit's first id and id count, for units with a space before them.

    Units that begin with a letter or sign are encoded as one text, whose ids are
    dealt back by their sizes in bytes.
    """
    alone = pc.match_substring_regex(units, _BLANK_START).to_numpy(zero_copy_only=False)
    if sizes is None:
        alone[:] = True
    odd = [coder(" " + unit) for unit in units.filter(pa.array(alone)).to_pylist()]
    joined = units.filter(pa.array(~alone))
    ids = np.array(coder("".join([f" {unit}" for unit in joined.to_pylist()])), np.uint32)
    stops = np.cumsum(pc.binary_length(joined).to_numpy(zero_copy_only=False) + 1)
    ends = np.searchsorted(np.cumsum(sizes[ids]), stops) + 1 if len(joined) else np.zeros(0, np.int64)
    begin, size = np.zeros(len(units), np.int64), np.zeros(len(units), np.int64)
    size[~alone] = np.diff(ends, prepend=0)
    begin[~alone] = ends - size[~alone]
    size[alone] = [len(x) for x in odd]
    begin[alone] = len(ids) + np.cumsum(size[alone]) - size[alone]
    return np.concatenate([ids, np.fromiter(chain.from_iterable(odd), np.uint32)]), begin, size
