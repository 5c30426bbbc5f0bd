"""Log-probabilities of texts by a small causal self-attention model.

A text is read as its words, A-Z in lower case, each after one space, and cut into
subwords by a public tokenizer. The model predicts each subword from up to ``2 * NEAR``
before it. Texts are cut into windows that overlap by a block: the first block is context
only, so every subword is scored once, in batches under a causal mask.

Every subword of the vocabulary has a chance. The most frequent ones are outputs of their
own; the next ones form small classes, so that no target needs the chances of them all, and
the others form groups, each twice as large as the one before. Classes and groups are outputs
too, and a second softmax tells their members apart. Attention adds to what the subword just
before says, which is counted over all words of the training documents. The weights are
trained in numpy on every training document once, in rounds of growing size: each task
learns from its part, and the mean of the tasks' weights starts the next round.
"""

from __future__ import annotations

import base64
import math
import os
import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from numpy.lib.stride_tricks import as_strided
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, DoubleType, LongType, StructField, StructType

from jobmart.llm.common import kept_in_worker, saved, text_bytes
from jobmart.sources.tables import read_table

#: Split pattern of the tokenizer's vocabulary, without its rule for runs of spaces: words follow one space.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
END = 50256
#: Subwords that the model tells apart as context, and the width of its layers.
SEEN, WIDTH, HIDDEN = 1024, 24, 32
#: Outputs of the first softmax: single subwords, then groups, then classes, whose members a second one tells apart.
FIRST, CLASSES, MEMBERS = 64, 11, 32
#: Subwords that a window scores, as many as are given before them, and those that look at the same ones.
BLOCK, NEAR = 64, 16
#: Training documents that one task learns from, at least, and the growth of the number of tasks between rounds.
PART, GROWTH = 1000, 8
#: Texts, their bytes, and windows that are worked on at once.
TEXTS, PORTION, STEP = 200, 1 << 22, 16
#: Steps after which the groups' members learn from what attention found.
LATER = 8
#: Words that a task keeps counts or ids of, and chances that it works out at once.
KEPT, CHANCES = 1 << 17, 1 << 22
#: Words whose counts every task holds, at most; the others are joined.
FREQUENT = 1 << 16
START = SEEN + 1
#: Stands for the end of a text among its words.
END_WORD = b" "
#: Subwords that are single, and those that are single or in a class.
SINGLE = FIRST - CLASSES - 7
NAMED = SINGLE + CLASSES * MEMBERS
#: Where groups of subwords start, by rank, and the number of outputs: the first softmax, then members of classes.
GROUPS = [NAMED << k for k in range(7)]
OUTPUTS = FIRST + CLASSES * MEMBERS


def subwords(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("subwords", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


class Reader:
    """Texts as subword ids; remembers the ids of words."""

    def __init__(self, path: str):
        tokenizer = subwords(path)
        self.encode, self.known = tokenizer.encode_ordinary, {}
        self.after_space = np.array([tokenizer.decode_single_token_bytes(i)[:1] == b" " if i < END else False
                                     for i in range(END + 1)])

    def words(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, as the bytes of 16-bit numbers."""
        if len(self.known) > KEPT:
            self.known.clear()
        self.known[END_WORD] = np.uint16(END).tobytes()
        new = [w for w in dict.fromkeys(words) if w not in self.known]
        text = "".join([" " + w.decode(errors="replace") for w in new])
        ids = np.array(self.encode(text), np.uint16)
        begin = np.flatnonzero(self.after_space[ids])
        if len(begin) == len(new) and not re.search(r"[^\S ]", text):
            ends = [*(2 * begin[1:]).tolist(), 2 * len(ids)]
            joined, at = ids.tobytes(), 0
            for word, end in zip(new, ends):
                self.known[word] = joined[at:end]
                at = end
        else:  # spaces other than the plain one may join words
            for word in new:
                self.known[word] = np.array(self.encode(" " + word.decode(errors="replace")), np.uint16).tobytes()
        return [self.known[w] for w in words]

    def text(self, words: list[bytes]) -> np.ndarray:
        """The ids of the words, and an end."""
        return np.frombuffer(b"".join(self.words([*words, END_WORD])), np.uint16)


def portions(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """Slices of ``TEXTS`` rows, and of fewer where texts are long: only one text may exceed ``PORTION`` bytes."""
    for some in (batch.slice(k, TEXTS) for k in range(0, len(batch), TEXTS)):
        sizes = pc.binary_length(some.column(column)).to_numpy().astype(np.int64)
        cuts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // PORTION, prepend=-1)).tolist()
        for start, end in zip(cuts, [*cuts[1:], len(some)]):
            yield some.slice(start, end - start)


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, n) of the texts in the first column; a word comes again where a task meets very many."""
    counts = Counter()
    found = lambda: pa.RecordBatch.from_arrays(
        [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])
    for text in chain.from_iterable(batch.column(0) for batch in batches):
        counts.update(text.as_py().lower().split())
        if len(counts) > KEPT:
            yield found()
            counts.clear()
    yield found()


def windows(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(inputs, targets, text) of all blocks: ``2 * BLOCK`` inputs for ``BLOCK`` targets, -1 after the end.

    Texts are given, and targets returned, as ranks of subwords by frequency.
    """
    blocks = np.array([-(-len(t) // BLOCK) for t in texts], np.int64)
    begin = BLOCK * (np.cumsum(blocks + 1) - blocks)
    line = np.full(BLOCK * int((blocks + 1).sum()), -1, np.int64)
    for start, text in zip(begin.tolist(), texts):
        line[start:start + len(text)] = text
    first = np.concatenate([b + BLOCK * np.arange(n) for b, n in zip(begin, blocks)])
    inputs = np.r_[START, np.where(line < 0, START, np.minimum(line, SEEN))[:-1]]
    return (inputs[first[:, None] + np.arange(-BLOCK, BLOCK)], line[first[:, None] + np.arange(BLOCK)],
            np.repeat(np.arange(len(texts)), blocks))


#: Columns of what is worked out of each subword's embedding; ``OWN`` is its own part of the hidden layer.
VALUE, KEY = slice(0, HIDDEN), slice(HIDDEN, HIDDEN + WIDTH)
OWN, QUERY = slice(KEY.stop, KEY.stop + HIDDEN), slice(KEY.stop + HIDDEN, 2 * (HIDDEN + WIDTH))
SHAPES = {"embed": (SEEN + 2, WIDTH), "layers": (WIDTH, QUERY.stop), "place": (NEAR, 2 * NEAR),
          "out": (HIDDEN, FIRST), "member": (CLASSES, HIDDEN, MEMBERS)}
SIZE = sum(math.prod(s) for s in SHAPES.values())
#: 0 where a place would see a later one.
EARLIER = (np.arange(2 * NEAR) <= NEAR + np.arange(NEAR)[:, None]).astype(np.float32)
#: Bound of the exponents, so that sums of their powers are finite.
STEEPEST = 40
np.empty(1 << 24, np.int8)  # freed at once, so that the allocator keeps the memory of smaller arrays for the next ones


def new_weights() -> np.ndarray:
    rng = np.random.default_rng(1)
    spread = {"embed": 0.4, "place": 0.0, "out": 0.0, "member": 0.0}
    weights = {name: rng.normal(0, spread.get(name, s[0] ** -0.5), s) for name, s in SHAPES.items()}
    weights["layers"][:, QUERY] *= WIDTH ** -0.5
    return np.concatenate([part.ravel() for part in weights.values()]).astype(np.float32)


def named(weights: np.ndarray) -> dict[str, np.ndarray]:
    ends = np.cumsum([math.prod(s) for s in SHAPES.values()])
    return {name: part.reshape(s) for (name, s), part in zip(SHAPES.items(), np.split(weights, ends[:-1]))}


def in_view(line: np.ndarray) -> np.ndarray:
    """The ``2 * NEAR`` rows of each window that ``NEAR`` targets may look at, without a copy."""
    n, (window, row, one) = len(line), line.strides
    return as_strided(line, (n, BLOCK // NEAR, 2 * NEAR, line.shape[2]), (window, NEAR * row, row, one))


def forward(w: dict[str, np.ndarray], before: np.ndarray, inputs: np.ndarray) -> tuple:
    """(logits of the first softmax for each target, hidden layer, what ``gradient`` needs besides).

    ``before`` holds the outputs' log-chances after each input.
    """
    used = inputs[:, BLOCK - NEAR:].astype(np.int16).ravel()
    order = np.argsort(used, kind="stable")
    ordered = used.take(order)
    new = np.ones(len(used), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=new[1:])
    starts = np.flatnonzero(new)
    distinct, at = ordered[starts], np.empty(len(used), np.int64)
    at[order] = np.cumsum(new) - 1
    embed = w["embed"].take(distinct, axis=0)
    line = (embed @ w["layers"]).take(at, axis=0, mode="clip").reshape(len(inputs), -1, QUERY.stop)
    seen, own = in_view(line), line[:, NEAR:].reshape(len(inputs), -1, NEAR, QUERY.stop)
    v, k, q = seen[..., VALUE], seen[..., KEY], own[..., QUERY]
    a = q @ k.transpose(0, 1, 3, 2)
    a += w["place"]
    np.exp(bounded(a), out=a)
    a *= EARLIER
    a /= (a @ np.ones(2 * NEAR, a.dtype))[..., None]
    h = a @ v
    h += own[..., OWN]
    np.maximum(h, 0, out=h)
    hidden = h.reshape(-1, HIDDEN)
    logits = hidden @ w["out"]
    rows = inputs[:, BLOCK:].reshape(-1, 1) * (OUTPUTS // MEMBERS) + np.arange(FIRST // MEMBERS)
    logits += before.reshape(-1, MEMBERS).take(rows, axis=0, mode="clip").reshape(-1, FIRST)
    return bounded(logits), hidden, (a, v, k, q, embed, distinct, at, order, starts)


def bounded(logits: np.ndarray) -> np.ndarray:
    """The same array, its values within the bound."""
    np.minimum(logits, STEEPEST, out=logits)
    return np.maximum(logits, -STEEPEST, out=logits)


def first_output(outputs: np.ndarray) -> np.ndarray:
    """The outputs of the first softmax that lead to ``outputs``: a member's class, or the output itself."""
    return np.where(outputs < FIRST, outputs, FIRST - CLASSES - FIRST // MEMBERS + outputs // MEMBERS)


def within_classes(w: dict[str, np.ndarray], before: np.ndarray, inputs: np.ndarray, outputs: np.ndarray,
                   hidden: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[slice]]:
    """(places, hidden layer, logits of the class's members, slice of each class) of the outputs that are members."""
    row = (outputs // MEMBERS).astype(np.int8)
    places = np.argsort(row, kind="stable")
    ends = np.cumsum(np.bincount(row + 1, minlength=OUTPUTS // MEMBERS + 1))[FIRST // MEMBERS:]
    places, ends = places[ends[0]:], (ends - ends[0]).tolist()
    parts = [slice(*pair) for pair in zip(ends, ends[1:])]
    own = hidden.take(places, axis=0)
    logits = before.reshape(-1, MEMBERS).take(
        inputs[:, BLOCK:].ravel()[places] * (OUTPUTS // MEMBERS) + row[places], axis=0, mode="clip")
    for part, member in zip(parts, w["member"]):
        logits[part] += own[part] @ member
    return places, own, bounded(logits), parts


def softmax_gradient(logits: np.ndarray, wanted: np.ndarray, shares: np.ndarray) -> float:
    """Turn the logits into the gradient of the loss, in which each row has its share; return that loss."""
    places = wanted + logits.shape[1] * np.arange(len(logits))
    chosen = logits.ravel().take(places)
    d = np.exp(logits, out=logits)
    total = d @ np.ones(d.shape[1], d.dtype)
    d *= (shares / total)[:, None]
    d.ravel()[places] -= shares
    return float(shares @ (np.log(total) - chosen))


def product(left: np.ndarray, right: np.ndarray, n: int) -> np.ndarray:
    """``left.T @ right``, summed over ``n`` blocks of rows, which is faster where there are many rows."""
    left, right = (m.reshape(n, -1, m.shape[1]) for m in (left, right))
    return (left.transpose(0, 2, 1) @ right).sum(axis=0)


def gradient(w: dict[str, np.ndarray], before: np.ndarray, inputs: np.ndarray,
             outputs: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Mean loss over the wanted outputs that are not -1, its gradient, and the hidden layer."""
    logits, hidden, (a, v, k, q, embed, distinct, at, order, starts) = forward(w, before, inputs)
    wanted = outputs.ravel()
    shares = (wanted >= 0).astype(logits.dtype)
    shares /= shares.sum()
    places, inner, d_inner, parts = within_classes(w, before, inputs, wanted, hidden)
    loss = softmax_gradient(logits, first_output(np.maximum(wanted, 0)), shares)
    loss += softmax_gradient(d_inner, wanted[places] % MEMBERS, shares[places])
    g = {"out": product(hidden, logits, len(inputs)), "member": np.stack([inner[part].T @ d_inner[part] for part in parts])}
    dh = logits @ w["out"].T
    d_hidden = np.empty_like(inner)
    for part, member in zip(parts, w["member"]):
        d_hidden[part] = d_inner[part] @ member.T
    dh[places] += d_hidden
    dh *= hidden > 0
    dh = dh.reshape(*q.shape[:3], HIDDEN)
    da = dh @ v.transpose(0, 1, 3, 2)
    da *= a
    da -= a * (da @ np.ones(2 * NEAR, a.dtype))[..., None]
    g["place"] = da.sum(axis=(0, 1))
    d = np.zeros((len(inputs), BLOCK // NEAR + 1, NEAR, QUERY.stop), dh.dtype)
    d[:, 1:, :, OWN] = dh
    d[:, 1:, :, QUERY] = da @ k
    for layer, seen in ((VALUE, a.transpose(0, 1, 3, 2) @ dh), (KEY, da.transpose(0, 1, 3, 2) @ q)):
        d[:, :-1, :, layer] = seen[:, :, :NEAR]
        d[:, 1:, :, layer] += seen[:, :, NEAR:]
    d = d.reshape(-1, QUERY.stop)
    g["layers"] = product(embed.take(at, axis=0, mode="clip"), d, len(inputs))
    g["embed"] = np.zeros(SHAPES["embed"], d.dtype)
    g["embed"][distinct] = np.add.reduceat((d @ w["layers"].T).take(order, axis=0), starts, axis=0)
    return loss, np.concatenate([g[name].ravel() for name in SHAPES]), hidden


class Model:
    """Weights of the attention and of the groups' members, and the counts they start from.

    ``counts`` are those of all subwords.
    """

    def __init__(self, counts: dict[int, int]):
        sizes = np.array([counts.get(i, 0) for i in range(END + 1)]) + 0.5
        order = np.argsort(-sizes, kind="stable")
        self.rank = np.empty(END + 1, np.int64)
        self.rank[order] = np.arange(END + 1)
        self.output = np.r_[np.arange(SINGLE), np.arange(FIRST, OUTPUTS),
                            SINGLE - 1 + np.searchsorted(GROUPS, np.arange(NAMED, END + 1), "right")]
        self.frequency = sizes[order] / sizes.sum()
        self.share = np.log(self.frequency).astype(np.float32)
        self.weights = np.r_[new_weights(), np.zeros(HIDDEN * (END + 1 - NAMED), np.float32)]
        self.follow(np.zeros((SEEN + 2, OUTPUTS + 1)))

    def neighbours(self, words: list[np.ndarray], times: np.ndarray) -> np.ndarray:
        """How often each output follows each subword within words; ``START`` is before, the last column after them."""
        lengths = np.array([len(w) for w in words], np.int64)
        ranks = self.rank[np.concatenate(words)]
        last = np.cumsum(lengths) - 1
        before, after = np.r_[START, np.minimum(ranks, SEEN)[:-1]], self.output[ranks]
        before[last - lengths + 1] = START
        cells = np.r_[before * (OUTPUTS + 1) + after, np.minimum(ranks[last], SEEN) * (OUTPUTS + 1) + OUTPUTS]
        found = np.bincount(cells, np.r_[np.repeat(times, lengths), times], (SEEN + 2) * (OUTPUTS + 1))
        return found.reshape(SEEN + 2, OUTPUTS + 1)

    def follow(self, neighbours: np.ndarray) -> None:
        """Set the outputs' chances after each subword. After a word, any other may start."""
        inner, ends = neighbours[:, :-1].copy(), neighbours[:, -1:]
        inner += ends * inner[START] / max(1, inner[START].sum())
        anywhere = np.bincount(self.output, self.frequency, OUTPUTS)
        chances = (inner + 2 * anywhere) / (inner.sum(axis=1, keepdims=True) + 2)
        chances[:, FIRST - CLASSES:FIRST] = chances[:, FIRST:].reshape(-1, CLASSES, MEMBERS).sum(axis=2)
        chances[:, FIRST:] /= np.repeat(chances[:, FIRST - CLASSES:FIRST], MEMBERS, axis=1)
        self.before = np.log(chances).astype(np.float32)

    def members(self, ranks: np.ndarray, hidden: np.ndarray) -> Iterator[tuple]:
        """(places, weights, chances, wanted members) of each group that ``ranks`` has members of."""
        rest = self.weights[SIZE:].reshape(-1, HIDDEN)
        for start, end in zip(GROUPS, [*GROUPS[1:], END + 1]):
            places, weights = np.flatnonzero((ranks >= start) & (ranks < end)), rest[start - NAMED:end - NAMED]
            size = min(1024, CHANCES // (end - start))
            for at in range(0, len(places), size):
                part = places[at:at + size]
                logits = hidden[part] @ weights.T + self.share[start:end]
                chances = np.exp(logits - logits.max(axis=1, keepdims=True))
                chances /= chances.sum(axis=1, keepdims=True)
                yield part, weights, chances, ranks[part] - start

    def learn(self, texts: Iterator[list[np.ndarray]], n_texts: float, rate: float) -> None:
        """Go through the texts once; ``rate`` falls while some ``n_texts`` of them pass.

        Attention learns by the Adam method. Groups learn from what it finds, each at its own pace.
        """
        first, second = np.zeros(SIZE, np.float32), np.zeros(SIZE, np.float32)
        self.weights = self.weights.copy()
        attention, paces = self.weights[:SIZE], {}
        rng, step, seen = np.random.default_rng(1), 0, 0
        for some in texts:
            inputs, targets, _ = windows([self.rank[t] for t in some])
            outputs = np.where(targets < 0, -1, self.output[targets])
            now = rate * max(0.05, 1 - seen / n_texts)
            rare, found = targets >= NAMED, []
            parts = np.array_split(rng.permutation(len(inputs)), -(-len(inputs) // STEP))
            for n, part in enumerate(parts, 1):
                step += 1
                _, g, hidden = gradient(named(attention), self.before, inputs[part], outputs[part])
                first += np.float32(0.1) * (g - first)
                g *= g
                g -= second
                g *= np.float32(0.01)
                second += g
                np.sqrt(second, out=g)
                g += np.float32(1e-8)
                np.divide(first, g, out=g)
                g *= np.float32(now * math.sqrt(1 - 0.99 ** step) / (1 - 0.9 ** step))
                attention -= g
                found.append((targets[part][rare[part]], hidden[rare[part].ravel()]))
                if n % LATER == 0 or n == len(parts):
                    self.learn_groups(*map(np.concatenate, zip(*found)), 25 * now, paces)
                    found.clear()
            seen += len(some)

    def learn_groups(self, ranks: np.ndarray, hidden: np.ndarray, rate: float, paces: dict[int, np.ndarray]) -> None:
        """Let the groups' members learn from the hidden layer at the places of ``ranks``."""
        for places, weights, chances, wanted in self.members(ranks, hidden):
            chances[np.arange(len(wanted)), wanted] -= 1
            g = chances.T @ hidden[places]
            pace = paces.setdefault(len(weights), np.full(weights.shape, 1e-4, np.float32))
            pace += g * g
            weights -= np.float32(rate) * g / np.sqrt(pace)

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Natural log-probability of each subword of the texts, in turn."""
        inputs, targets, _ = windows([self.rank[t] for t in texts])
        w = named(self.weights[:SIZE])
        ranks, found = np.maximum(targets, 0).ravel(), np.empty(targets.size, np.float32)
        goals, rest, hiddens = self.output[ranks], [], []

        def chances(logits: np.ndarray, wanted: np.ndarray) -> np.ndarray:
            chosen = logits.ravel().take(wanted + logits.shape[1] * np.arange(len(logits)))
            return chosen - np.log(np.exp(logits, out=logits) @ np.ones(logits.shape[1], logits.dtype))

        for at in range(0, len(inputs), STEP):  # small enough for the processor's cache
            logits, hidden, _ = forward(w, self.before, inputs[at:at + STEP])
            here = slice(at * BLOCK, at * BLOCK + len(logits))
            found[here] = chances(logits, first_output(goals[here]))
            places, _, logits, _ = within_classes(w, self.before, inputs[at:at + STEP], goals[here], hidden)
            found[here][places] += chances(logits, goals[here][places] % MEMBERS)
            grouped = np.flatnonzero(ranks[here] >= NAMED)
            rest.append(grouped + at * BLOCK)
            hiddens.append(hidden[grouped])
        rest = np.concatenate(rest)
        for places, _, chances, wanted in self.members(ranks[rest], np.concatenate(hiddens)):
            found[rest[places]] += np.log(np.maximum(chances[np.arange(len(wanted)), wanted], 1e-30))
        return found[targets.ravel() >= 0]


def rounds(n_parts: int) -> list[range]:
    """The parts that each round learns from: every part once."""
    ends = [0]
    while ends[-1] < n_parts:
        ends.append(min(n_parts, ends[-1] + GROWTH ** (len(ends) - 1)))
    return [range(*pair) for pair in zip(ends, ends[1:])]


def rare_count(words: DataFrame) -> int:
    """The least count that at most ``FREQUENT`` words exceed."""
    sizes = words.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n"))
    total = 0
    for n, n_words in sizes.limit(FREQUENT + 1).collect():  # every count has a word at least
        total += n_words
        if total > FREQUENT:
            return n
    return 0


def score_documents(docs: DataFrame, vocabulary: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, held_out, n_tokens, n_known, train_tokens, base_score, score) of every row.

    ``score`` is the model's log10-probability of the text, ``base_score`` that by the frequency of its
    words and its end among the training documents, all but those held out. A null or empty text is
    only an end; a row without an id belongs to the training documents, and repeated rows count again.
    """
    held_out = F.coalesce(F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(5)) == 1, F.lit(False))
    rows = docs.select(F.col(id_col).alias("id"), text_bytes(text_col).alias("text"), held_out.alias("held_out"))
    training = rows.where(~F.col("held_out"))
    reader = lambda: kept_in_worker(f"subwords {vocabulary}", lambda: Reader(vocabulary))

    def counted(count):
        """What ``count`` finds in the subwords of all words, an array of numbers, summed up by place."""
        def of_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = 0
            for batch in batches:
                if len(batch):
                    ids = [np.frombuffer(i, np.uint16) for i in reader().words(batch.column(0).to_numpy(zero_copy_only=False).tolist())]
                    total = total + count(ids, batch.column(1).to_numpy()).ravel()
            places = np.flatnonzero(total)
            if len(places):
                yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(total[places].astype(np.int64))],
                                                 ["place", "n"])

        found = words.mapInArrow(of_part, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
        return found["place"].to_numpy(), found["n"].to_numpy()

    words = saved(training.select("text").mapInArrow(count_words, "word binary, n long")
                          .groupBy("word").agg(F.sum("n").alias("n")))
    n_docs = training.count()
    n_words, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    n_all, distinct = n_words + n_docs, distinct + (n_docs > 0)  # the end is a token too
    frequent = {bytes(r["word"]): r["n"] for r in words.where(F.col("n") > rare_count(words)).collect()}

    places, n = counted(lambda ids, times: np.bincount(np.concatenate(ids), np.repeat(times, [len(i) for i in ids]),
                                                       END + 1))
    model = Model(dict(zip(places.tolist(), n.tolist())) | {END: n_docs})
    neighbours = model.neighbours([np.array([END])], np.array([n_docs]))
    places, n = counted(model.neighbours)
    neighbours.ravel()[places] += n
    model.follow(neighbours)

    part_size = max(PART, 10 * math.sqrt(n_docs))  # both the parts and their number grow with the input
    n_parts = math.ceil(n_docs / part_size) if n_docs else 0
    parts = saved(training.select("text").repartition(max(1, n_parts)))
    for round_, chosen in enumerate(rounds(n_parts)):
        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            first = next(batches, None)
            if first is not None:
                start = model.weights
                model.learn(([reader().text(text.lower().split()) for text in some.column(0).to_pylist()]
                             for batch in chain([first], batches) for some in portions(batch, 0)),
                            part_size, 0.015 / (1 + round_))
                change = model.weights - start
                places = np.flatnonzero(change)
                yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(change[places].astype(float))],
                                                 ["place", "change"])

        # the other parts are left out before their texts go to Python
        changes = (parts.where(F.spark_partition_id().between(chosen[0], chosen[-1]))
                        .mapInArrow(learn, "place long, change double")
                        .groupBy("place").agg(F.sum("change").alias("change")).toArrow())
        model.weights[changes["place"].to_numpy()] += changes["change"].to_numpy() / len(chosen)

    floor = n_all + 0.5 * (distinct + 1)
    chance = {word: float(np.log10((n + 0.5) / floor)) for word, n in frequent.items()}
    chance[END_WORD] = float(np.log10((n_docs + 0.5) / floor))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in portions(whole, 1):
                texts = [[*text.lower().split(), END_WORD] for text in batch.column(1).to_pylist()]
                sizes = np.array([len(words) for words in texts])
                begin = np.cumsum(sizes) - sizes
                coded = pa.array(chain.from_iterable(texts), pa.binary(), size=int(sizes.sum())).dictionary_encode()
                word, distinct_words = coded.indices.to_numpy().astype(np.int64), coded.dictionary.to_numpy(zero_copy_only=False).tolist()
                ids = reader().words(distinct_words)
                length = np.array([len(i) // 2 for i in ids])
                ids, first = np.frombuffer(b"".join(ids), np.uint16), np.cumsum(length) - length
                lengths = length[word]
                at = np.cumsum(lengths) - lengths
                line = ids[np.repeat(first[word] - at, lengths) + np.arange(lengths.sum())]
                scores = np.add.reduceat(model.score(np.split(line, at[begin[1:]])).astype(float), at[begin])
                known = np.array([chance.get(w, 0.0) for w in distinct_words])[word]
                rare = known == 0  # their frequencies are joined
                ends = np.r_[0, np.cumsum(np.add.reduceat(rare.astype(np.int32), begin))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(2), pa.array(sizes), pa.array(np.add.reduceat(known, begin)),
                     pa.array(scores / math.log(10)),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), coded.dictionary.take(pa.array(word[rare])))],
                    ["id", "held_out", "n_tokens", "common", "score", "rare"])

    scored = saved(rows.mapInArrow(score, StructType([
        rows.schema["id"], StructField("held_out", BooleanType()), StructField("n_tokens", LongType()),
        StructField("common", DoubleType()), StructField("score", DoubleType()),
        StructField("rare", ArrayType(BinaryType()))])))
    scored = scored.withColumn("row", F.monotonically_increasing_id())
    found = F.coalesce("n", F.lit(0))
    rare = (scored.select("row", F.explode("rare").alias("word")).join(words, "word", "left").groupBy("row").agg(
        F.sum(F.log10((found + 0.5) / F.lit(float(floor)))).alias("rare_base"),
        F.count_if(found == 0).alias("unknown")))
    return scored.join(rare, "row", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens",
        (F.col("n_tokens") - F.coalesce("unknown", F.lit(0)) - (0 if n_docs else 1)).alias("n_known"),
        F.lit(n_all).cast("long").alias("train_tokens"),
        (F.col("common") + F.coalesce("rare_base", F.lit(0.0))).alias("base_score"), "score")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probabilities of all documents, by the model and by word frequencies."""
    return score_documents(read_table(spark, tables_dir, "documents"),
                           os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
