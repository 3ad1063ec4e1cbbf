"""A BPE tokenizer compiled to a finite-state transducer.

Reading a word symbol by symbol, the number of tokens so far depends on little:
which tokens are under way, and which token ends where each of them began.
That is a state, and each arc from it says how many tokens more (or fewer) the
text has than before, and which token ends there.  States and arcs are made when
a text first needs them and then kept.

A stream of text is cut into chunks of equal length that run side by side.  The
map of a chunk leads from the state before it to the state after it; the end of
any word leads back to the first state, so most maps are constant and every
chunk may start from a guess.  Where the chunk before ends in another state, the
part that this changes is run again, until all maps fit together.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

#: How texts are split into words by the tokenizers that can be compiled.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: What may follow an apostrophe as one word with it.
SHORT = ("s", "t", "re", "ve", "m", "ll", "d")
#: Ends a text in a batch.  Texts are valid UTF-8, which surrogates are not.
END = "\ud8ff"
#: Classes of characters: unknown yet, white space, letter, number, anything else.
NEW, SPACE, LETTER, NUMBER, OTHER = range(5)
#: Added to the class of characters that Python's tables lack; the tokenizer may know them.
UNNAMED = 8
#: Symbols in a chunk.
CHUNK = 128
#: States that a process keeps, give or take those of one piece; beyond them it starts over.
MOST_STATES = 120_000
#: Rows by which the table of states grows.
ROWS = 8192
#: Characters that are read at a time.  Longer texts are cut at white space.
PIECE = 1 << 19


def byte_letters() -> list[str]:
    """The letter by which byte-level vocabularies write each byte."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class Transducer:
    """Token counts and ids of whole texts, as the tokenizer's own library gives them."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, splits = spec["model"], (spec["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        kinds = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
        if (model["type"] != "BPE" or model.get("end_of_word_suffix") != "</w>" or kinds != ["NFC", "Replace", "Lowercase"]
                or splits[0].get("pattern") != {"Regex": SPLIT} or model.get("ignore_merges")):
            raise ValueError(f"{path} splits texts in a way that can't be compiled")
        self.splitter = Tokenizer.from_file(path)
        #: Special tokens stand for themselves; inside the stream each is a symbol from 512 up.
        self.special = [(t["content"], t["id"]) for t in spec["added_tokens"]]
        self.classes = np.zeros(0x110000, np.uint8)
        self._read_merges(model["vocab"], model["merges"])
        self._start_over()

    def _read_merges(self, vocab: dict[str, int], merges: list) -> None:
        """Rank and parts of each merged token, and a tree of all tokens by their symbols."""
        letters = byte_letters()
        self.parts: dict[int, tuple[int, int, int]] = {}
        self.rank: dict[tuple[int, int], int] = {}
        spelled = {vocab[c + end]: (b + last,) for b, c in enumerate(letters) for end, last in (("", 0), ("</w>", 256))}
        for at, pair in enumerate(merges):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            a, b, whole = vocab[left], vocab[right], vocab[left + right]
            self.rank[a, b] = at
            self.parts[whole] = at, a, b
            spelled[whole] = spelled[a] + spelled[b]
        self.length = np.ones(max([*vocab.values(), *(i for _, i in self.special)]) + 1, np.int32)
        self.tree: dict[int, int] = {}  # node * 512 + symbol: node
        self.token: dict[int, int] = {}  # node: token
        for token, symbols in spelled.items():
            self.length[token] = len(symbols)
            if token in self.parts and not self._apart(*self.parts[token][1:], self.parts[token][0]):
                continue  # other merges always come first
            node = 0
            for s in symbols:
                node = self.tree.setdefault(node * 512 + s, len(self.tree) + 1)
            self.token[node] = token
        self.inner = {key // 512 for key in self.tree}

    def _apart(self, x: int, y: int, until: float = float("inf")) -> bool:
        """Whether no merge before ``until`` joins the end of ``x`` to the start of ``y``.

        Goes back in time: the part made last is taken apart again, and each two
        parts that ever met at the border must not have been merged while both
        were there.  Of equal merges the left one goes first.
        """
        x_ends = y_ends = until
        while True:
            rank = self.rank.get((x, y))
            if rank is not None and rank < x_ends and rank <= y_ends:
                return False
            x_made, y_made = self.parts.get(x), self.parts.get(y)
            if x_made is None and y_made is None:
                return True
            if y_made is None or x_made is not None and x_made[0] > y_made[0]:
                x_ends, _, x = x_made
            else:
                y_ends, y, _ = y_made

    def _start_over(self) -> None:
        """Forget all states but the first, in which nothing is under way."""
        self.beside: dict[tuple[int, int], bool] = {}
        self.states: dict[tuple, int] = {((0, -1, 0),): 0}
        self.under_way = [((0, -1, 0),)]
        self.column = np.full(512 + len(self.special), -1, np.int32)
        self.columns = 0
        self.table = np.full((ROWS, 64), -1, np.int32)
        self.arcs = np.zeros((3, 4096), np.int32)  # next state, tokens more, token that ends
        self.n_arcs = 0

    def _add_arc(self, state: int, symbol: int) -> None:
        """Find the token that ends with ``symbol`` and what is under way after it."""
        ended, more, going = -1, 0, []
        if symbol >= 512:
            ended, more = self.special[symbol - 512][1], 1
        else:
            for node, before, tokens in self.under_way[state]:
                child = self.tree.get(node * 512 + symbol)
                if child is None:
                    continue
                token = self.token.get(child)
                if ended < 0 and token is not None:
                    near = before < 0 or self.beside.get((before, token))
                    if near is None:
                        near = self.beside[before, token] = self._apart(before, token)
                    if near:
                        ended, more = token, tokens + 1
                if symbol < 256 and child in self.inner:
                    going.append((child, before, tokens))
        target = 0
        if symbol < 256:
            key = (*((node, before, tokens - more) for node, before, tokens in going), (0, ended, 0))
            target = self.states.setdefault(key, len(self.states))
            if target == len(self.under_way):
                self.under_way.append(key)
                if target == len(self.table):
                    self.table = np.concatenate([self.table, np.full((ROWS, self.table.shape[1]), -1, np.int32)])
        if self.n_arcs == self.arcs.shape[1]:
            self.arcs = np.concatenate([self.arcs, np.zeros_like(self.arcs)], axis=1)
        self.arcs[:, self.n_arcs] = target, more, ended
        self.table[state, self.column[symbol]] = self.n_arcs
        self.n_arcs += 1

    def _classes(self, codes: np.ndarray) -> np.ndarray:
        """The class of each character; the tokenizer itself is asked about new ones."""
        found = self.classes[codes]
        if found.min(initial=1) == NEW:
            pieces = self.splitter.pre_tokenizer.pre_tokenize_str
            for code in np.unique(codes[found == NEW]).tolist():
                c = chr(code)
                if 0xD800 <= code < 0xE000:
                    kind = SPACE if c == END else OTHER
                elif self.splitter.normalizer.normalize_str(c) == " " or len(pieces(f"a{c}a")) == 2:
                    kind = SPACE
                elif len(pieces(f"a{c}a")) == 1:
                    kind = LETTER
                else:
                    kind = NUMBER if len(pieces(c + c)) == 2 else OTHER
                self.classes[code] = kind + UNNAMED * (unicodedata.category(c) == "Cn")
            found = self.classes[codes]
        return found

    def symbols(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The stream of symbols of all texts, and where in it each text ends.

        A symbol is a byte of a word, more 256 if it is the word's last.
        """
        whole = END.join([*texts, ""])
        for i, (content, _) in enumerate(self.special):
            whole = whole.replace(content, chr(0xD800 + i))
        given = whole
        if not whole.isascii():
            whole = unicodedata.normalize("NFC", whole).replace("\u03a3", "\u03c3")
        whole = whole.lower()
        codes = np.frombuffer(whole.encode("utf-32-le", "surrogatepass"), np.uint32)
        kinds = self._classes(codes)
        if kinds.max() > UNNAMED:
            whole = re.sub("[^\ud800-\udfff]+", lambda m: self.splitter.normalizer.normalize_str(m[0]), given)
            codes = np.frombuffer(whole.encode("utf-32-le", "surrogatepass"), np.uint32)
            kinds = self._classes(codes) & (UNNAMED - 1)
        last = np.empty(len(codes), bool)
        last[-1] = True
        np.not_equal(kinds[1:], kinds[:-1], out=last[:-1])
        last |= kinds == NUMBER
        for at in np.flatnonzero((codes == 39) & last & (np.concatenate([[True], last[:-1]]))).tolist():
            # A lone apostrophe takes the start of the letters after it.
            for short in SHORT:
                if whole.startswith(short, at + 1):
                    last[at], last[at + len(short)] = False, True
                    break
        data = np.frombuffer(whole.encode("utf-8", "surrogatepass"), np.uint8)
        first = np.flatnonzero((data & 0xC0) != 0x80)
        final = np.concatenate([first[1:], [len(data)]]) - 1
        stream = data.astype(np.int32)
        stream[final[last]] += 256
        kept = np.repeat(kinds != SPACE, final - first + 1)
        special = np.flatnonzero((codes >= 0xD800) & (codes < 0xD800 + len(self.special)))
        for at in special.tolist():
            kept[first[at]:final[at]] = False
            stream[final[at]] = 512 + int(codes[at]) - 0xD800
        ends = np.cumsum(kept)[first[codes == ord(END)]]
        return stream[kept], ends

    def _step(self, states: np.ndarray, columns: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """The arcs that lead on from ``states``, made if need be."""
        arcs = self.table[states, columns]
        if arcs.min(initial=0) < 0:
            new = np.flatnonzero(arcs < 0)
            for key in np.unique(states[new].astype(np.int64) * 1024 + symbols[new]).tolist():
                self._add_arc(key // 1024, key % 1024)
            arcs[new] = self.table[states[new], columns[new]]
        return arcs

    def run(self, symbols: np.ndarray) -> np.ndarray:
        """The arc taken at every symbol of a stream that starts with a word."""
        if not len(symbols):
            return np.zeros(0, np.int32)
        if len(self.under_way) > MOST_STATES:
            self._start_over()
        for s in np.flatnonzero((np.bincount(symbols, minlength=len(self.column)) > 0) & (self.column < 0)):
            self.column[s], self.columns = self.columns, self.columns + 1
        if self.columns > self.table.shape[1]:
            more = np.full((len(self.table), self.columns - self.table.shape[1] + 16), -1, np.int32)
            self.table = np.concatenate([self.table, more], axis=1)
        chunks = -(-len(symbols) // CHUNK)
        grid = np.full(chunks * CHUNK, symbols[-1], np.int32)
        grid[:len(symbols)] = symbols
        grid = np.ascontiguousarray(grid.reshape(chunks, CHUNK).T)
        columns = self.column[grid]
        taken = np.zeros_like(grid)
        before = np.zeros(chunks, np.int32)
        states = before
        for k in range(CHUNK):
            taken[k] = self._step(states, columns[k], grid[k])
            states = self.arcs[0, taken[k]]
        after = states.copy()
        while True:
            should = np.concatenate([[0], after[:-1]]).astype(np.int32)
            wrong = np.flatnonzero(should != before)
            if not len(wrong):
                return taken.T.reshape(-1)[:len(symbols)]
            before, states = should, should[wrong]
            for k in range(CHUNK):
                arcs = self._step(states, columns[k, wrong], grid[k, wrong])
                was, states = self.arcs[0, taken[k, wrong]], self.arcs[0, arcs]
                taken[k, wrong] = arcs
                differs = was != states
                wrong, states = wrong[differs], states[differs]
                if not len(wrong):
                    break
            after[wrong] = states

    def _pieces(self, texts: list[str | None]) -> Iterator[tuple[list[int], list[str]]]:
        """Texts, or parts of long ones, in groups of about ``PIECE`` characters, with their places."""
        places, parts, volume = [], [], 0
        for place, text in enumerate(texts):
            at, text = 0, text or ""
            while at < len(text) or not at:
                cut = text.find(" ", at + PIECE)
                end = len(text) if cut < 0 else cut
                places.append(place)
                parts.append(text[at:end])
                volume, at = volume + end - at, max(end, 1)
                if volume >= PIECE:
                    yield places, parts
                    places, parts, volume = [], [], 0
        if parts:
            yield places, parts

    def count(self, texts: list[str | None]) -> np.ndarray:
        """Tokens of each text; a null text has none."""
        out = np.zeros(len(texts), np.int64)
        for places, parts in self._pieces(texts):
            stream, ends = self.symbols(parts)
            taken = self.run(stream)
            total = np.concatenate([[0], np.cumsum(self.arcs[1, taken], dtype=np.int64)])[ends]
            np.add.at(out, places, np.diff(total, prepend=0))
        return out

    def ids(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text as little-endian 32-bit numbers.

        The arc at the end of a word tells its last token, the arc before that
        token the one before it, and so on, for all words at once.
        """
        out = [b""] * len(texts)
        for places, parts in self._pieces(texts):
            stream, ends = self.symbols(parts)
            taken = self.run(stream)
            token = self.arcs[2, taken]
            ending = np.zeros(len(stream) + 1, bool)
            at = np.flatnonzero(stream >= 256)
            while len(at):
                ending[at] = True
                at = at - self.length[token[at]]
                at = at[at >= 0]
                at = at[stream[at] < 256]
            data = token[ending[:-1]].astype("<u4").tobytes()
            cuts = (4 * np.concatenate([[0], np.cumsum(ending[:-1])])[ends]).tolist()
            for place, a, b in zip(places, [0, *cuts], cuts):
                out[place] += data[a:b]
        return out


@lru_cache(maxsize=1)
def transducer(path: str) -> Transducer:
    """The transducer of this process, which keeps its states from task to task."""
    return Transducer(path)
