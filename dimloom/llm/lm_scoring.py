"""Scores texts with a language model: their log10 probability.

A text's words, lower-cased (A-Z), are cut into subword ids of a public
vocabulary, and a causal self-attention model gives every id's probability
after those before it. Where a word begins, its probability p is the product of
its ids' probabilities, times the chance that the next word begins after them,
divided by the chance that a word begins here; so all words together never get
more than one. That is mixed with what the whole corpus has of the word:

    (p + (count + distinct * p) / (all + distinct)) / 2

so a frequent word is worth at least half its share, and a word never seen has
only the model's. As windows are short and texts come back to their own words,
the share of the word among the text's earlier words is mixed in as well, with
a weight that grows from nothing to ``COPY`` as there is more of the text to
copy from. After its words each text has one end, which counts as a word.

Word counts cover all training texts. The most frequent words, at most
``COMMON`` of them, are sent to every task and settled there; the others, a small
part of all, are joined with the table of counts. The attention model learns
from every word of all training texts. They are cut into passages, which Spark
deals over learners, whose number grows with the corpus. Each round takes its
part of the passages, and the learners' weights are averaged after it.

A missing text is empty and has only its end. Repeated rows score alike.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimloom.llm.attention import BEGIN, END, WINDOW, AttentionModel
from dimloom.llm.text import split_words
from dimloom.workspace import ensure_rdd_checkpoint_dir, new_work_dir

COMMON = 300_000
PASSAGE = 512  # subword ids dealt together
LEARNER_IDS = 4_000_000  # that one learner gets, so that they fit in memory
ROUNDS, STEPS, RATE = 2, 200, 0.3
BLOCK = 1 << 16  # weights averaged together
KNOWN = 800_000  # words that a task remembers at once
COPY = 0.2  # weight of the text's own earlier words, once there are many of them
COPY_HALF = 100  # earlier words that give half that weight
STOP = b" "  # the end of a text; no word has a space
SPACE = "\u2581"  # how the vocabulary writes the space before a word
LEARNT = pa.schema({"word": pa.int64(), "n": pa.int64(), "ids": pa.list_(pa.int32()), "before": pa.int32()})


class Words(dict):
    """Numbers words in the order they are met; ``new`` holds those met since it was last emptied."""

    def __init__(self) -> None:
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number

    def numbers(self, text: str | None) -> np.ndarray:
        words = split_words(text, lower=True)
        words.append(STOP)
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)).view(np.int64)


def _subwords(library: sentencepiece.SentencePieceProcessor, words: list[bytes]) -> list[list[int]]:
    """Ids of each word; only the first id of a word is one that begins words."""
    found = library.encode([w.decode() for w in words], num_threads=1)
    first, byte, sign = library.piece_to_id(SPACE), library.piece_to_id("<0x00>"), SPACE.encode()
    for at in [at for at, word in enumerate(words) if word == STOP or sign in word or not found[at]]:
        # The vocabulary's own sign for a space would read as another word.
        found[at] = [END] if words[at] == STOP else [first, *[byte + b for b in words[at]]]
    return found


def word_beginnings(library: sentencepiece.SentencePieceProcessor) -> np.ndarray:
    """Whether each id begins a word; the end of a text counts as one."""
    return np.array([i == END or library.id_to_piece(i).startswith(SPACE) for i in range(library.get_piece_size())])


def read_training(texts: DataFrame, pieces: bytes) -> DataFrame:
    """What there is to learn from column ``text``, in numbered rows of three kinds.

    Some have (word, n): the hash of a word, the end included, and how often it was met; a word can have several.
    Others have (ids, before): the next subword ids of the texts, which all come once and in order, and the id
    before them. The last have (before, n): a subword id and how often it was met, which also can be several rows.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        nothing, met = np.zeros(0, np.int64), np.zeros(library.get_piece_size(), np.int64)

        def rows(**columns: pa.Array) -> pa.RecordBatch:
            size = len(next(iter(columns.values())))
            return pa.RecordBatch.from_arrays([columns[f.name].cast(f.type) if f.name in columns else pa.nulls(size, f.type) for f in LEARNT], schema=LEARNT)

        seen, total = _Seen(library, nothing, nothing), nothing
        for whole in batches:
            for at in range(0, whole.num_rows, 200):
                word = np.concatenate(seen.look_up(whole.slice(at, 200).column("text").to_pylist()))
                found = np.bincount(word, minlength=len(total))
                found[:len(total)] += total
                total, ids = found, seen.subwords(word)[0]
                met += np.bincount(ids, minlength=len(met))
                start = np.arange(0, len(ids), PASSAGE)
                yield rows(ids=pa.ListArray.from_arrays(pa.array(np.append(start, len(ids)), pa.int32()), pa.array(ids)), before=pa.array(np.append(END, ids)[start]))
            if len(seen.words) > KNOWN:
                yield rows(word=pa.array(seen.hash), n=pa.array(total))
                seen, total = _Seen(library, nothing, nothing), nothing
        yield rows(word=pa.array(seen.hash), n=pa.array(total))
        yield rows(before=pa.array(np.flatnonzero(met)), n=pa.array(met[met > 0]))

    found = texts.select("text").mapInArrow(read, "word bigint, n bigint, ids array<int>, before int")
    return found.withColumn("row", F.monotonically_increasing_id())


def fit_attention(training: DataFrame, pieces: bytes) -> AttentionModel:
    """Learn from all passages that ``read_training`` gave, which are read several times; ``pieces`` is the vocabulary's model file."""
    context, passages = training.sparkSession.sparkContext, training.where("ids IS NOT NULL")
    library = sentencepiece.SentencePieceProcessor(model_proto=pieces)
    counts = np.zeros(library.get_piece_size(), np.int64)
    met = training.where("ids IS NULL AND word IS NULL").groupBy("before").agg(F.sum("n").alias("n"))
    for row in met.collect():  # at most one row for each id
        counts[row["before"]] = row["n"]
    model, learners = AttentionModel(counts, word_beginnings(library)), -(-int(counts.sum()) // (LEARNER_IDS * ROUNDS))
    # A single learner has nothing to average, so it takes all passages at once.
    parts = [passages.where(F.col("row") % ROUNDS == number) for number in range(ROUNDS)] if learners > 1 else [passages]
    for number, part in enumerate(parts if counts.sum() >= WINDOW else []):
        learn = _learner(context.broadcast(model), number)
        dealt = part.select("row", "ids", "before").repartition(learners).sortWithinPartitions("row")  # the same order in every run
        model.set_weights(_average(dealt.mapInArrow(learn, "block int, n bigint, weights array<float>")))
    return model


def _learner(sent: Broadcast, number: int):
    """Trains on one partition's passages and gives back the weights in blocks, with the number of ids learnt from."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, before = [np.zeros(0, np.int32)], [np.zeros(0, np.int32)]
        for batch in batches:
            lengths = batch.column("ids").value_lengths().to_numpy()
            found = batch.column("ids").flatten().to_numpy()
            earlier = np.roll(found, 1)
            earlier[np.cumsum(lengths) - lengths] = batch.column("before").to_numpy()
            ids.append(found)
            before.append(np.where(earlier == END, BEGIN, earlier))
        joined = np.concatenate(ids)
        if len(joined) >= WINDOW:
            model = copy.deepcopy(sent.value)
            model.train(joined, np.concatenate(before), STEPS, RATE / (number + 1), seed=number)
            weights = model.flat_weights()
            blocks = [weights[at:at + BLOCK] for at in range(0, len(weights), BLOCK)]
            yield pa.RecordBatch.from_arrays([
                pa.array(range(len(blocks)), pa.int32()), pa.array([len(joined)] * len(blocks)), pa.array(blocks, pa.list_(pa.float32())),
            ], names=["block", "n", "weights"])

    return learn


def _average(learnt: DataFrame) -> np.ndarray:
    """Mean of the learners' weights, each by the number of ids it had. Blocks are added up apart, whatever the number of learners."""

    def mean(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n, block = 0.0, 0, 0
        for part in parts:
            for block, count, weights in zip(*[part.column(c).to_pylist() for c in ("block", "n")], part.column("weights")):
                total, n = total + count * weights.values.to_numpy().astype(np.float64), n + count
        yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([total / n], pa.list_(pa.float64()))], names=["block", "weights"])

    rows = learnt.groupBy("block").applyInArrow(mean, "block int, weights array<double>").collect()
    return np.concatenate([row["weights"] for row in sorted(rows, key=lambda r: r["block"])])


def score_texts(documents: DataFrame, counts: DataFrame, model: AttentionModel, pieces: bytes) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for each row of ``documents``.

    base_score is the sum of log10((n + 1) / (all + distinct + 1)). ``counts`` has the hash of each word
    of the training texts and how often it occurs, and is read several times.
    """
    context = documents.sparkSession.sparkContext
    total, distinct = (int(x or 0) for x in counts.agg(F.sum("n"), F.count("*")).first())
    # How many words have each count: few rows, as high counts are rare.
    sizes = counts.groupBy("n").count().orderBy(F.desc("n")).limit(COMMON).toPandas()
    within = sizes[sizes["count"].cumsum() <= COMMON]
    least = int(within["n"].min()) if len(within) else 1 << 62
    common = counts.where(F.col("n") >= least).toPandas().sort_values("word")
    sent = context.broadcast((common["word"].to_numpy(np.int64), common["n"].to_numpy(np.int64), model, pieces))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, known_counts, attention, vocabulary = sent.value
        library = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
        seen = _Seen(library, names, known_counts)
        for whole in batches:
            for at in range(0, whole.num_rows, 200):
                yield _score_batch(whole.slice(at, 200), seen, attention, total, distinct)
            if len(seen.words) > KNOWN:
                seen = _Seen(library, names, known_counts)

    parts = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        score, "row bigint, doc_id bigint, word bigint, rare boolean, n_tokens bigint, n_known bigint, base double, score double, fresh double, copied double"
    )
    n = F.coalesce("n", F.lit(0))
    rare = parts.join(counts, "word", "left")
    base, mixed = F.log10((n + 1) / F.lit(float(total + distinct + 1))), F.log10(F.col("fresh") * _mixture(F.pow(F.lit(10.0), "score"), n, total, distinct) + F.col("copied"))
    return (
        rare.select(
            "row", "doc_id", "n_tokens", F.when(F.col("rare"), (n > 0).cast("bigint")).otherwise(F.col("n_known")).alias("n_known"),
            F.when(F.col("rare"), base).otherwise(F.col("base")).alias("base"), F.when(F.col("rare"), mixed).otherwise(F.col("score")).alias("score"),
        )
        .groupBy("row").agg(
            F.max("doc_id").alias("doc_id"), F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"),
            F.lit(total).cast("bigint").alias("train_tokens"), F.sum("base").alias("base_score"), F.sum("score").alias("score"),
        ).drop("row")
    )


def _mixture(p: Column | np.ndarray, n: Column | np.ndarray, total: int, distinct: int) -> Column | np.ndarray:
    return (p + (n + distinct * p) / float(max(total + distinct, 1))) / 2


def copy_shares(word: np.ndarray, text: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every word of the joined texts, the weight left to the other models and what copying an earlier word adds."""
    nth = np.arange(len(word))
    # Sorting one number for text, word and place is much faster than sorting by all three.
    group, order = np.divmod(np.sort((text * (word.max() + 1) + word) * len(word) + nth), len(word))
    new = np.append(True, group[1:] != group[:-1])
    earlier = np.empty(len(word), np.int64)
    earlier[order] = nth - np.maximum.accumulate(np.where(new, nth, 0))
    return 1 - COPY * place / (place + COPY_HALF), COPY * earlier / (place + COPY_HALF)


class _Seen:
    """Words met by a task, with their hashes, corpus counts (-1 if not among the common ones) and subword ids."""

    def __init__(self, library: sentencepiece.SentencePieceProcessor, names: np.ndarray, counts: np.ndarray):
        self.library, self.names, self.counts, self.words = library, names, counts, Words()
        self.hash, self.count = np.empty(0, np.int64), np.empty(0, np.int64)
        self.ids, self.length = np.empty(0, np.int32), np.empty(0, np.int64)

    def look_up(self, texts: list[str | None]) -> list[np.ndarray]:
        numbers = [self.words.numbers(t) for t in texts]
        if new := self.words.new:
            self.words.new = []
            hashes, ids = _hashes(new), _subwords(self.library, new)
            count = np.full(len(new), -1, np.int64)
            if len(self.names):
                at = np.minimum(np.searchsorted(self.names, hashes), len(self.names) - 1)
                count = np.where(self.names[at] == hashes, self.counts[at], -1)
            self.hash, self.count = np.append(self.hash, hashes), np.append(self.count, count)
            self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(ids), np.int32))
            self.length = np.append(self.length, np.fromiter(map(len, ids), np.int64, len(ids)))
            self.start = np.cumsum(self.length) - self.length
        return numbers

    def subwords(self, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Subword ids of numbered words, and where each word's first one is."""
        length = self.length[word]
        first = np.cumsum(length) - length
        return self.ids[np.arange(length.sum()) - np.repeat(first - self.start[word], length)], first


def _score_batch(batch: pa.RecordBatch, seen: _Seen, model: AttentionModel, total: int, distinct: int) -> pa.RecordBatch:
    """A row for each text with the sums over its common words, and one for each other word."""
    numbers = seen.look_up(batch.column("text").to_pylist())
    word, n_words = np.concatenate(numbers), np.array([len(x) for x in numbers])
    ids, first = seen.subwords(word)
    begin = np.cumsum(n_words) - n_words
    logs, begins = model.log_probabilities(ids, np.diff(np.append(first[begin], len(ids))))
    following = np.append(begins[first[1:]], 0)
    following[np.append(begin[1:], len(word)) - 1] = 0  # nothing follows the end of a text
    p = np.clip((np.add.reduceat(logs, first) + following - begins[first]) / np.log(10), -300, 0)
    n, text = seen.count[word], np.repeat(np.arange(len(n_words)), n_words)
    rare = n < 0
    base = np.where(rare, 0, np.log10((np.maximum(n, 0) + 1) / (total + distinct + 1)))
    fresh, copied = copy_shares(word, text, np.arange(len(word)) - np.repeat(begin, n_words))
    mixed = np.where(rare, 0, np.log10(fresh * _mixture(10**p, np.maximum(n, 0), total, distinct) + copied))
    rows, ids_ = batch.column("row"), batch.column("doc_id")
    late = pa.array(text[rare])
    k, m = len(n_words), int(rare.sum())
    return pa.RecordBatch.from_arrays([
        pa.concat_arrays([rows, rows.take(late)]), pa.concat_arrays([ids_, ids_.take(late)]),
        # Texts' own rows have no word to look up; their number spreads them over the join.
        pa.array(np.append(rows.to_numpy(), seen.hash[word[rare]])), pa.array(np.arange(k + m) >= k),
        pa.array(np.append(n_words, np.zeros(m, np.int64))), pa.array(np.append(np.add.reduceat((~rare).astype(np.int64), begin), np.zeros(m, np.int64))),
        pa.array(np.append(np.add.reduceat(base, begin), np.zeros(m))), pa.array(np.append(np.add.reduceat(mixed, begin), p[rare])),
        pa.array(np.append(np.ones(k), fresh[rare])), pa.array(np.append(np.zeros(k), copied[rare])),
    ], names=["row", "doc_id", "word", "rare", "n_tokens", "n_known", "base", "score", "fresh", "copied"])


def score_corpus(documents: DataFrame, learn: Column, pieces: bytes) -> DataFrame:
    """Score all documents with a model of those for which ``learn`` holds."""
    spark = documents.sparkSession
    ensure_rdd_checkpoint_dir(spark)
    folder = new_work_dir(spark, "training")
    read_training(documents.where(learn), pieces).write.parquet(folder)
    training = spark.read.parquet(folder)
    counts = training.where("word IS NOT NULL").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    return score_texts(documents, counts, fit_attention(training, pieces), pieces)
