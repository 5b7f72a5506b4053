"""Byte-pair encoding as a streaming transducer, and its decoder.

The encoding of a text's prefix that ends at a token boundary is a prefix
of the whole encoding.  So the transducer keeps, for each place in a word, only
the last token of the encoding up to there.  Short words are read from their end
instead, and the tokens of their beginnings are remembered.  Of two neighbouring tokens it
checks that the merge list leaves them apart.  Every token spans at most
``lookahead`` symbols (the longest merge result), so a final boundary lies
within the last ``lookahead`` symbols: tokens on which all encodings up to
those places agree can't change any more and are emitted.  Memory depends
on the merge list, not on the length of the input.

Reads tokenizer files in JSON with a byte-level BPE model, words split by a
pattern and an optional end-of-word suffix.  Null texts count as empty.
"""

from __future__ import annotations

import codecs
import json
import os
import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice
from types import ModuleType

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.sources.tables import load_table

WHITE_SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"
_CACHED_WORDS = 400_000  # encoded words remembered, with the marks around them; beyond that the oldest are forgotten
_CACHED_PAIRS = 200_000  # pairs of neighbouring tokens remembered
_CACHED_STARTS = 200_000  # encoded beginnings of short words remembered
_SHORT_WORD = 100        # symbols
_TAIL = 4                # symbols by which the tokens that may end at a place are looked up
_SHORT_TOKENS = range(_TAIL - 1, 0, -1)


def _byte_symbols() -> list[str]:
    """The printable stand-in of every byte: itself, or the next code point from 256 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    out, spare = [], 256
    for b in range(256):
        out.append(chr(b if b in shown else spare))
        spare += b not in shown
    return out


class Transducer:
    """Splits one word's symbols into tokens, emitting each once it is stable."""

    def __init__(self, merges: list[list[str]], suffix: str) -> None:
        self.never = len(merges)
        self.rank: dict[tuple[str, str], int] = {}
        self.suffix = suffix
        # How each token comes about: its first merge, whose halves exist by then.
        self.halves: dict[str, tuple[str, str, int]] = {}
        for i, (a, b) in enumerate(merges):
            self.rank[a, b] = i
            self.halves.setdefault(a + b, (a, b, i))
        # Lengths of the tokens that end in these symbols (and the suffix), longest first.
        self.lookahead, lengths = 1, defaultdict(set)
        for token in self.halves:
            mark = suffix if suffix and token.endswith(suffix) else ""
            body = token.removesuffix(mark)
            self.lookahead = max(self.lookahead, len(body))
            lengths[body[-_TAIL:] + mark].add(len(body))
        self.lengths = {tail: sorted(found | {*range(1, _TAIL)}, reverse=True) for tail, found in lengths.items()}
        self._edges: dict[tuple[str, int], list[tuple[str, int]]] = {}
        self._apart: dict[tuple[str, str], bool] = {}
        self._starts: dict[str, tuple[str, ...]] = {}

    def _edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """What stands at one edge of the token while it is merged, latest first.

        Each part comes with the rank of the merge that ends it.
        """
        known = self._edges.get((token, side))
        if known is None:
            known, ends = [(token, self.never)], self.halves.get(token)
            while ends:
                known.append((ends[side], ends[2]))
                ends = self.halves.get(ends[side])
            self._edges[token, side] = known
        return known

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether no merge joins the two tokens while their own symbols are merged.

        Goes back in time through the pairs that meet at the boundary.  A pair
        joins if its merge comes before those that end its parts; of equal
        merges the leftmost comes first.
        """
        a, b = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while True:
            joins = self.rank.get((a[i][0], b[j][0]), self.never)
            if joins < a[i][1] and (joins <= b[j][1] and joins < self.never):
                return False
            made_left = a[i + 1][1] if i + 1 < len(a) else -1
            made_right = b[j + 1][1] if j + 1 < len(b) else -1
            if made_left < 0 and made_right < 0:
                return True
            if made_left > made_right:
                i += 1
            else:
                j += 1

    def _fits(self, before: str, token: str) -> bool:
        """``_stay_apart``, remembered."""
        if len(self._apart) >= _CACHED_PAIRS:
            self._apart.clear()
        fits = self._apart[before, token] = self._stay_apart(before, token)
        return fits

    def _split_short(self, symbols: str, mark: str) -> tuple[str, ...]:
        """Tokens of a short word, or without the suffix as ``mark`` of a word's beginning.

        Many words begin alike, so the tokens of beginnings are remembered.
        """
        halves, apart, starts = self.halves, self._apart, self._starts
        for length in self.lengths.get(symbols[-_TAIL:] + mark, _SHORT_TOKENS):
            if length > len(symbols):
                continue
            token = symbols[-length:] + mark
            if token in halves or length == 1:
                start = symbols[:-length]
                if not start:
                    return (token,)
                before = starts.get(start)
                if before is None:
                    before = self._split_short(start, "")
                    if len(starts) >= _CACHED_STARTS:
                        starts.clear()
                    starts[start] = before
                fits = apart.get((before[-1], token))
                if self._fits(before[-1], token) if fits is None else fits:
                    return *before, token
        raise ValueError(f"No token ends {symbols!r}")

    def split(self, symbols: str) -> Iterable[str]:
        """Tokens of a word given as byte symbols; the suffix is added to its last symbol."""
        if 0 < len(symbols) <= _SHORT_WORD:
            return self._split_short(symbols, self.suffix)
        return self._split_long(symbols)

    def _split_long(self, symbols: str) -> Iterator[str]:
        """Reads place by place, so that what is stable can leave."""
        halves, reach, size, apart = self.halves, self.lookahead, len(symbols), self._apart
        lengths = self.lengths
        base, emitted = 0, ""                  # the last stable boundary, and the token before it
        last: dict[int, tuple[int, str]] = {}  # per place after it: where its last token begins, and the token

        def find(end: int) -> tuple[int, str]:
            """The last token of the encoding up to this place; looks only at places where it may begin."""
            mark = self.suffix if end == size else ""
            for length in lengths.get(symbols[max(end - _TAIL, 0):end] + mark, _SHORT_TOKENS):
                start = end - length
                if start < base:
                    continue
                token = symbols[start:end] + mark
                if token in halves or length == 1:
                    before = (last.get(start) or find(start))[1] if start > base else emitted
                    fits = not before or apart.get((before, token))
                    if self._fits(before, token) if fits is None else fits:
                        last[end] = start, token
                        return last[end]
            raise ValueError(f"No token ends at place {end} of {symbols!r}")

        def path(place: int) -> list[int]:
            places = [place]
            while places[-1] > base:
                # A last token that began before the boundary can't be on the final path.
                places.append(max(last[places[-1]][0], base))
            return places[::-1]

        for end in range(1, size):
            find(end)
            if end - base >= 4 * reach:
                live = [path(p) for p in range(end - reach + 1, end + 1)]
                stable = 0
                while all(len(p) > stable + 1 for p in live) and len({p[stable + 1] for p in live}) == 1:
                    stable += 1
                cut = live[0][stable]
                if cut > base:
                    yield from (last[place][1] for place in live[0][1:stable + 1])
                    emitted = last[cut][1]
                    for place in range(base + 1, cut + 1):
                        del last[place]
                    base = cut
        if size:
            find(size)
            yield from (last[place][1] for place in path(size)[1:])


def _ends_at_space(pattern: str) -> bool:
    """Whether no match of the pattern can hold white space; doubtful patterns count as those that can."""
    others = regex.findall(r"\[\^[^\]]*\]", pattern)
    rest = regex.sub(r"\[\^[^\]]*\]", "", pattern)
    return all(r"\s" in o for o in others) and not regex.search(r"[ .]|\\[^pd]|\(\?|\p{Cc}", rest)


class BytePairCodec:
    """Encoder and decoder of one tokenizer file (its JSON text)."""

    def __init__(self, definition: str) -> None:
        d = json.loads(definition)
        model = d["model"]
        self.suffix = model.get("end_of_word_suffix") or ""
        self.ids = dict(model["vocab"])
        self.special = {t["content"]: t["id"] for t in d["added_tokens"]}
        named = {i: t for t, i in [*self.ids.items(), *self.special.items()]}
        self.strings = [named.get(i, "") for i in range(max(named) + 1)]
        self.transducer = Transducer([m if isinstance(m, list) else m.split(" ") for m in model["merges"]], self.suffix)
        pattern = next(p["pattern"]["Regex"] for p in d["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self._word = regex.compile(pattern)
        self._by_space = _ends_at_space(pattern)
        self._special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._space = regex.compile(WHITE_SPACE)
        self._bytes = dict(enumerate(_byte_symbols()))
        self._byte_of = {s: b for b, s in self._bytes.items()}
        self._packed = {token: i.to_bytes(4, "little") for token, i in self.ids.items()}
        self._words: dict[str, bytes] = {}

    def _word_ids(self, word: str) -> bytes:
        plain = word.isascii() and word.isprintable() and " " not in word  # such bytes stand for themselves
        symbols = word if plain else word.encode("utf-8").decode("latin-1").translate(self._bytes)
        return b"".join([self._packed[t] for t in self.transducer.split(symbols)])

    def normalize(self, text: str) -> str:
        """Composed, white space as single spaces, each character in lower case."""
        return self._lower(self._space.sub(" ", text))

    @staticmethod
    def _lower(text: str) -> str:
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def _new_word(self, word: str) -> bytes:
        """Ids of what isn't known yet, a word or several without white space; short ones are remembered."""
        known, words = self._words, self._word.findall(word) if self._by_space else [word]
        ids = self._word_ids(word) if words == [word] else b"".join([known.get(w) or self._new_word(w) for w in words])
        if len(word) <= 64:
            if len(known) >= _CACHED_WORDS:  # the oldest quarter goes; frequent words soon come back
                for old in list(islice(known, _CACHED_WORDS // 4)):
                    del known[old]
            known[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The text's token ids as little-endian unsigned 32-bit integers."""
        text = text or ""
        known, new, out = self._words.get, self._new_word, []
        for part in self._special.split(text) if any(s in text for s in self.special) else [text]:
            if part in self.special:
                out.append(self.special[part].to_bytes(4, "little"))
                continue
            if self._by_space:  # white space only parts words, so it needs no replacing
                part = self._lower(part)
                # Python also splits at four control characters that are no white space.
                words = self._word.findall(part) if any(c in part for c in "\x1c\x1d\x1e\x1f") else part.split()
            else:
                words = self._word.findall(self.normalize(part))
            out += [known(w) or new(w) for w in words]
        return b"".join(out)

    def token_text(self, ids: bytes) -> str:
        """The vocabulary's own strings for the ids, parted by spaces."""
        return " ".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def decode(self, ids: bytes) -> Iterator[str]:
        """Readable text, token by token, with a space after each word.

        A character whose bytes lie in several tokens comes with the last of
        them; bytes that are no text come as U+FFFD.
        """
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for i in np.frombuffer(ids, "<u4").tolist():
            token = self.strings[i]
            if token in self.special:
                yield state.decode(b"", True) + token
                state.reset()
                continue
            ends = bool(self.suffix) and token.endswith(self.suffix)
            body = token[:-len(self.suffix)] if ends else token
            yield state.decode(bytes(self._byte_of[s] for s in body), ends) + (" " if ends else "")
        yield state.decode(b"", True)


def kept_codec(definition: str) -> BytePairCodec:
    """The codec of this Python process, with the words it knows from earlier tasks.

    This module's code comes anew with every task, so its own variables start
    empty each time; a module entered in ``sys.modules`` lasts as long as the process.
    """
    kept = sys.modules.setdefault("_kept_codec", ModuleType("_kept_codec"))
    if getattr(kept, "definition", None) != definition:
        kept.definition, kept.codec = definition, BytePairCodec(definition)
    return kept.codec


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode_texts(docs: DataFrame, definition: str, text: str = "text", ids: str = "token_ids",
                 token_text: str | None = None) -> DataFrame:
    """``docs`` with the text's ids as binary, and optionally the ids' token strings.

    Columns of the new names are replaced.  The tokenizer file's content is
    shipped with the tasks: its size doesn't depend on the data.
    """
    made = [ids] + ([token_text] if token_text else [])
    kept = docs.select(*[c for c in docs.columns if c not in made or c == text])
    rest = [c for c in kept.columns if c not in made]
    new = [F.lit(b"").alias(ids)] + ([F.lit("").alias(token_text)] if token_text else [])
    schema = kept.select(*rest, *new).schema

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = kept_codec(definition)
        for whole in batches:
            for at in range(0, whole.num_rows, 500):  # small batches: very long texts stay few at a time
                batch = whole.slice(at, 500)
                codes = [codec.encode(x.as_py()) for x in batch.column(text)]
                columns = [*(batch.column(c) for c in rest), pa.array(codes, pa.binary())]
                if token_text:
                    columns.append(pa.array([codec.token_text(c) for c in codes], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, [*rest, *made])

    return kept.mapInArrow(encode, schema)


def digest_tokens(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token count and digests of the ids and the decoded ids of every document.

    ``tokenizer`` is a tokenizer file; by default word_bpe_49k.json in the
    folder that TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = encode_texts(docs, read_definition(path), token_text="decoded")
    return encoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
