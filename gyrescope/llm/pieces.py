"""SentencePiece encoding and decoding with a tokenizer rebuilt from the model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

SPACE = "▁"
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2
WORD = f"{SPACE}*[^{SPACE}]+|{SPACE}+"
BATCH_BYTES = 3_000_000
WORDS_PER_SEQUENCE = 2_000
SEQUENCES = 4


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(field number, value) of one protobuf message; numbers as int, the rest as bytes."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = varint()
        kind = key & 7
        if kind == 0:
            yield key >> 3, varint()
        else:
            size = {1: 8, 5: 4}.get(kind) or varint()
            yield key >> 3, data[at : at + size]
            at += size


def parse_model(data: bytes) -> dict:
    """The parts of a SentencePiece model file that encoding needs."""
    model = {"pieces": [], "type": UNIGRAM, "unk_id": 0, "byte_fallback": False, "charsmap": b"", "prefix": True, "squeeze": True}
    for number, value in _fields(data):
        if number == 1:
            part = dict(_fields(value))
            score = struct.unpack("<f", part[2])[0] if 2 in part else 0.0
            model["pieces"].append((part.get(1, b"").decode(), score, part.get(3, NORMAL)))
        elif number == 2:
            part = dict(_fields(value))
            model |= {"type": part.get(3, UNIGRAM), "byte_fallback": bool(part.get(35, 0)), "suffix": bool(part.get(24, 0))}
        elif number == 3:
            part = dict(_fields(value))
            model |= {"charsmap": part.get(2, b""), "prefix": bool(part.get(3, 1)), "squeeze": bool(part.get(4, 1))}
            if not part.get(5, 1):
                raise ValueError("models without escaped white space are not supported")
    if model.get("suffix"):
        raise ValueError("models that mark white space as a suffix are not supported")
    model["unk_id"] = next(k for k, (_, _, kind) in enumerate(model["pieces"]) if kind == UNKNOWN)
    return model


def splits_at_spaces(model: dict) -> bool:
    """Whether no piece reaches from a word into the next one's marker, so that words can be encoded one by one."""
    return all(SPACE not in piece.lstrip(SPACE) and kind != USER_DEFINED for piece, _, kind in model["pieces"])


def build_tokenizer(data: bytes) -> Tokenizer:
    """A ``tokenizers`` tokenizer that encodes like the SentencePiece model in ``data``."""
    model = parse_model(data)
    pieces = model["pieces"]
    ids = {piece: k for k, (piece, _, _) in enumerate(pieces)}
    if model["type"] == UNIGRAM:
        scores = [(piece, score) for piece, score, _ in pieces]
        core = models.Unigram(scores, unk_id=model["unk_id"], byte_fallback=model["byte_fallback"])
    elif model["type"] == BPE:
        usable = {piece: score for piece, score, kind in pieces if kind in (NORMAL, USER_DEFINED)}
        merges = [
            (-score, ids[piece], ids[piece[:k]], (piece[:k], piece[k:]))
            for piece, score in usable.items()
            for k in range(1, len(piece))
            if piece[:k] in usable and piece[k:] in usable
        ]
        core = models.BPE(
            ids, [pair for *_, pair in sorted(merges)], unk_token=pieces[model["unk_id"]][0], fuse_unk=True, byte_fallback=model["byte_fallback"]
        )
    else:
        raise ValueError("only unigram and BPE models are supported")
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(model["charsmap"])] if model["charsmap"] else []
    if model["squeeze"]:
        steps += [normalizers.Replace(Regex("^ +| +$"), ""), normalizers.Replace(Regex(" {2,}"), " ")]
    if model["prefix"]:
        steps.append(normalizers.Prepend(SPACE))
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE)])
    if splits_at_spaces(model):
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(WORD), "isolated")
    if own := [AddedToken(piece, normalized=False) for piece, _, kind in pieces if kind == USER_DEFINED]:
        tokenizer.add_tokens(own)
    tokenizer.decoder = decoders.Sequence(
        [decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse(), *([decoders.Strip(" ", 1, 0)] if model["prefix"] else [])]
    )
    return tokenizer


class _Coder:
    """Encodes texts in batches; each distinct word of a batch is encoded once."""

    def __init__(self, data: bytes) -> None:
        model = parse_model(data)
        self.tokenizer = build_tokenizer(data)
        self.normalizer, self.prefix = self.tokenizer.normalizer, model["prefix"]
        self.plain = not model["charsmap"] and not model["squeeze"]
        self.split = splits_at_spaces(model)
        self.tokenizer.normalizer = normalizers.Sequence([])
        self.tokenizer.pre_tokenizer = pre_tokenizers.Sequence([])
        meant = {BYTE: lambda piece: bytes([int(piece[3:5], 16)]), UNKNOWN: lambda _: " ⁇ ".encode()}
        self.bytes = pa.array([meant.get(kind, str.encode)(piece) for piece, _, kind in model["pieces"]], pa.binary())

    def _prefixed(self, texts: pa.Array, mark: str) -> pa.Array:
        return pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(mark, texts, "")) if self.prefix else texts

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all words, number of ids of each): many words to a sequence, the sequences in parallel."""
        groups = [words[k : k + WORDS_PER_SEQUENCE] for k in range(0, len(words), WORDS_PER_SEQUENCE)]
        ids, sizes = [], []
        for k in range(0, len(groups), SEQUENCES):
            part = groups[k : k + SEQUENCES]
            for words, found in zip(part, self.tokenizer.encode_batch(part, is_pretokenized=True, add_special_tokens=False)):
                ids.append(np.array(found.ids, np.int32))
                sizes.append(np.bincount(np.array(found.word_ids, np.int64), minlength=len(words)))
        return np.concatenate([np.zeros(0, np.int32), *ids]), np.concatenate([np.zeros(0, np.int64), *sizes])

    def encode(self, texts: pa.Array) -> tuple[pa.ListArray, pa.Array]:
        """Token ids of each text (none of them null), and whether decoding them gives the text back."""
        if self.plain:
            marked = self._prefixed(pc.replace_substring(texts, " ", SPACE), SPACE)
        else:
            marked = pa.array([self.normalizer.normalize_str(t) if t else "" for t in texts.to_pylist()], pa.string())
        if self.split:
            words = pc.split_pattern(pc.replace_substring_regex(marked, f"([^{SPACE}]){SPACE}", f"\\1 {SPACE}"), " ")
        else:
            words = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32)), marked)
        coded = words.flatten().dictionary_encode()
        which = coded.indices.to_numpy()
        found, size = self._encode_words(coded.dictionary.to_pylist())
        ends = np.r_[0, np.cumsum(size)]
        decoded = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), self.bytes.take(pa.array(found))), b"")
        back = pc.binary_join(pa.ListArray.from_arrays(words.offsets, decoded.take(coded.indices)), b"")
        back = pc.replace_substring(back, SPACE.encode(), b" ")
        each = size[which]
        last = np.r_[0, np.cumsum(each)]
        flat = found[np.repeat(ends[which] - last[:-1], each) + np.arange(last[-1])]
        ids = pa.ListArray.from_arrays(pa.array(last[words.offsets.to_numpy()].astype(np.int32)), pa.array(flat))
        return ids, pc.equal(back, self._prefixed(texts, " ").cast(pa.binary()))


def verify_parity(data: bytes, texts: list[str]) -> None:
    """Raise an error unless documents with these texts get the SentencePiece library's ids."""
    known = sentencepiece.SentencePieceProcessor(model_proto=data).encode(texts, num_threads=1)
    built = _Coder(data).encode(pa.array(texts, pa.string()))[0].to_pylist()
    for text, a, b in zip(texts, known, built):
        if a != b:
            raise ValueError(f"the rebuilt tokenizer encodes {text[:80]!r} unlike SentencePiece")


def _samples(data: bytes) -> list[str]:
    """The model's own pieces, alone and in running text with repeated spaces and characters it may not know."""
    known = [piece.replace(SPACE, " ") for piece, _, kind in parse_model(data)["pieces"] if kind == NORMAL]
    gaps = ["", " ", "  ", "\n", " \u2603\U00010348 "]
    return known + [gaps[k // 50 % len(gaps)].join(known[k : k + 50]) + gaps[-1] for k in range(0, len(known), 50)]


@lru_cache(maxsize=1)
def _coder(data: bytes) -> _Coder:
    """One for all tasks of a Python worker, as each new tokenizer leaves memory behind."""
    return _Coder(data)


def encode_texts(docs: DataFrame, model: bytes, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_tokens, token_ids, round_trip): each whole text encoded with a SentencePiece model.

    ``model`` holds the bytes of the model file. ``round_trip`` tells whether decoding
    the ids gives the text back; it can be false where the model normalises text, and
    where a text holds the white-space marker itself. A null or empty text gives no
    ids and a true ``round_trip``. Repeated rows give repeated results. Parity with the
    SentencePiece library is checked on the model's own pieces and on running text before the job starts.
    """
    verify_parity(model, _samples(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(model)
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            part = np.cumsum(pc.binary_length(texts).to_numpy()) // BATCH_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
            for a, b in zip(cuts, cuts[1:]):
                own = pa.concat_arrays([texts.slice(a, b - a)])
                ids, same = coder.encode(own)
                columns = [batch.column(0).slice(a, b - a), pc.list_value_length(ids), ids, same]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "token_ids", "round_trip"])
                del own, ids, same, columns
                pa.default_memory_pool().release_unused()

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_tokens int, token_ids array<int>, round_trip boolean")


def decode_tokens(tokens: DataFrame, model: bytes, *, doc_id: str = "doc_id", token_ids: str = "token_ids") -> DataFrame:
    """(doc_id, text): texts decoded from token ids; null or empty ids give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = build_tokenizer(model)
        for batch in batches:
            texts = tokenizer.decode_batch([ids or [] for ids in batch.column(1).to_pylist()], skip_special_tokens=False)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    rows = tokens.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(token_ids).cast("array<int>").alias("token_ids"))
    return rows.mapInArrow(run, "doc_id long, text string")
