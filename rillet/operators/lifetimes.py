"""When keys with lifetimes expire and come back, in the order of a command log.

Every command first drops the keys that have expired by its issue time, whatever key it
is about itself.  An expiry is therefore due at the first later command issued at or after
it.  As long as the expiry lies after all issue times so far, that is where the running
maximum of issue times (``reached_us``) gets to it, which every command can tell by itself.
Otherwise issue times ran backwards, and that command is searched for.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass, replace
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.operators.ordered import with_running
from rillet.session import materialize

NEVER = 2**62  # a time or sequence number that no command reaches
CHUNK_BITS = 20  # a key's commands are followed in chunks of so many sequence numbers
BLOCK_BITS = 6  # sequence numbers per block of the search, and blocks per larger block

CREATE, EXPIRE, SET, DELETE = range(4)


def with_reached_time(commands: DataFrame) -> DataFrame:
    """``commands`` plus ``reached_us``: the latest issue time up to and including each command.

    The running maximum is computed per bucket of sequence numbers, so no task sees the whole log.
    """
    return with_running(commands.withColumn("_issued_us", F.unix_micros("issued_at")), [], "seq",
                        maxes={"reached_us": "_issued_us"}).drop("_issued_us")


def first_reaching(log: DataFrame, asked: DataFrame) -> DataFrame:
    """``seq, us, due``: the first entry of ``log`` after ``seq`` whose ``us`` is at least the asked one.

    ``log`` has unique ``seq``.  Each block of consecutive entries is searched for those asked
    within it; what isn't found there is asked of the log of block maxima, and so on, and
    then found in the block that answers.  Entries are only ever joined with their own block.
    """
    def in_block(asked: DataFrame, block: str, after: str) -> DataFrame:
        entries = log.select(F.shiftright("seq", BLOCK_BITS).alias(block), F.col("seq").alias("_at"), F.col("us").alias("_us"))
        later = F.when((F.col("_at") > F.col(after)) & (F.col("_us") >= F.col("us")), F.col("_at"))
        return asked.join(entries, block, "left").groupBy("seq", "us").agg(F.min(later).alias("due"))

    own = materialize(in_block(asked.distinct().withColumn("_block", F.shiftright("seq", BLOCK_BITS)), "_block", "seq"),
                      "reached-in-block")
    ends = log.agg(F.min(F.shiftright("seq", BLOCK_BITS)), F.max(F.shiftright("seq", BLOCK_BITS))).first()
    missing = own.where("due is null").select("seq", "us")
    if ends[0] == ends[1] or missing.isEmpty():
        return own
    blocks = log.groupBy(F.shiftright("seq", BLOCK_BITS).alias("seq")).agg(F.max("us").alias("us"))
    missing = missing.withColumn("_own", F.shiftright("seq", BLOCK_BITS))
    answers = first_reaching(materialize(blocks, "block-maxima"), missing.select(F.col("_own").alias("seq"), "us"))
    found = missing.join(answers.select(F.col("seq").alias("_own"), "us", F.col("due").alias("_block")), ["_own", "us"])
    return own.where("due is not null").unionByName(in_block(found, "_block", "seq"))


@dataclass
class Life:
    """A key's state: whether it exists, when it is due, and since when its commands count.

    It is due when a command's ``reached`` time gets to ``due_us`` or its number to ``due_seq``.
    ``from_us`` and ``from_seq`` are those of its last death; commands before that are void.
    """

    alive: bool = False
    due_us: int = NEVER
    due_seq: int = NEVER
    expires: int = NEVER
    from_us: int = -NEVER
    from_seq: int = NEVER

    def pass_time(self, reached: int, seq: int) -> None:
        if self.alive and (reached >= self.due_us or seq >= self.due_seq):
            self.alive, self.from_us, self.from_seq = False, self.due_us, self.due_seq

    def take(self, seq: int, reached: int, action: int, due_us: int, due_seq: int, expires: int) -> None:
        self.pass_time(reached, seq)
        if action in (SET, DELETE):
            self.alive, self.from_us, self.from_seq = action == SET, -NEVER, NEVER
        if action == SET or action == EXPIRE and self.alive:
            self.due_us, self.due_seq, self.expires = due_us, due_seq, expires
        elif action == CREATE and not self.alive:
            self.alive, self.due_us, self.due_seq, self.expires = True, NEVER, NEVER, NEVER


LIFE = "struct<alive:boolean,due_us:bigint,due_seq:bigint,expires:bigint,from_us:bigint,from_seq:bigint>"
SUMMARY = (f"kv_key string, chunk long, create_seq long, create_us long, first_seq long, first_us long, "
           f"if_alive {LIFE}, if_dead {LIFE}")
PRESENT = "kv_key string, alive boolean, expires_us long, from_us long, from_seq long"


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(dict(zip(schema.names, row, strict=True)))
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


_LONGS = [(n, pa.int64()) for n in ("due_us", "due_seq", "expires", "from_us", "from_seq")]
_LIFE = pa.struct([("alive", pa.bool_()), *_LONGS])
_SUMMARY = pa.schema([("kv_key", pa.string()), *((n, pa.int64()) for n in (
    "chunk", "create_seq", "create_us", "first_seq", "first_us")), ("if_alive", _LIFE), ("if_dead", _LIFE)])
_PRESENT = pa.schema([("kv_key", pa.string()), ("alive", pa.bool_()), *(
    (n, pa.int64()) for n in ("expires_us", "from_us", "from_seq"))])
_NAMES = ("alive", "due_us", "due_seq", "expires", "from_us", "from_seq")


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each chunk of a key's commands does to it, whether or not it exists before.

    Up to the first command that isn't a mere creation only the last creation matters; from
    there on both outcomes are followed.
    """
    def summaries() -> Iterator[tuple]:
        for (key, chunk), rows in groupby(_rows(batches), key=lambda r: r[:2]):
            created, first, outcomes = (None, None), (None, None), (Life(True), Life())
            for _, _, seq, reached, *command in rows:
                if first[0] is None and command[0] == CREATE:
                    created = seq, reached
                    continue
                if first[0] is None:
                    first = seq, reached
                for life in outcomes:
                    life.take(seq, reached, *command)
            yield key, chunk, *created, *first, *(dict(zip(_NAMES, astuple(life), strict=True)) for life in outcomes)

    yield from _batches(summaries(), _SUMMARY)


def _follow(batches: Iterator[pa.RecordBatch], until_us: int, reached_us: int) -> Iterator[pa.RecordBatch]:
    """Each key's present life from the summaries of its chunks, in order."""
    def lives() -> Iterator[tuple]:
        for key, chunks in groupby(_rows(batches), key=lambda r: r[0]):
            life = Life()
            for _, _, create_seq, create_us, first_seq, first_us, if_alive, if_dead in chunks:
                if create_seq is not None:
                    life.take(create_seq, create_us, CREATE, NEVER, NEVER, NEVER)
                if first_seq is not None:
                    life.pass_time(first_us, first_seq)
                    after = Life(**(if_alive if life.alive else if_dead))
                    unchanged = after.from_us == -NEVER and after.from_seq == NEVER
                    life = replace(after, from_us=life.from_us, from_seq=life.from_seq) if unchanged else after
            life.pass_time(reached_us, NEVER - 1)
            yield (key, life.alive and life.expires > until_us, None if life.expires == NEVER else life.expires,
                   life.from_us, life.from_seq)

    yield from _batches(lives(), _PRESENT)


def present_lives(entries: DataFrame, live: DataFrame, commands: DataFrame, until_us: int, reached_us: int) -> DataFrame:
    """``kv_key, alive, expires_us, from_us, from_seq`` of keys that have had a lifetime.

    ``entries`` are the table rows that the commands start from, and ``live`` the commands
    that count, from each key's last full reset on.  A command belongs to the present life
    if its ``reached_us`` is at least ``from_us`` or its number at least ``from_seq``.
    """
    command, expires = F.col("command"), F.col("expires_us")
    action = (F.when(command == "EXPIRE", EXPIRE).when(command.isin("SET", "SETEX"), SET)
              .when(command == "DEL", DELETE).otherwise(CREATE))
    early = live.where((expires != NEVER) & (expires <= F.col("reached_us"))).select("seq", expires.alias("us"))
    steps = live.select("kv_key", "seq", "reached_us", action.alias("action"), "expires_us",
                        F.when(expires > F.col("reached_us"), expires).otherwise(NEVER).alias("due_us"))
    if early.isEmpty():
        steps = steps.withColumn("due_seq", F.lit(NEVER))
    else:
        log = commands.select("seq", F.unix_micros("issued_at").alias("us"))
        due = first_reaching(log, early).select("seq", F.col("due").alias("due_seq"))
        steps = steps.join(due, "seq", "left").withColumn("due_seq", F.coalesce("due_seq", F.lit(NEVER)))
    start = entries.groupBy("kv_key").agg(F.coalesce(F.max(F.unix_micros("expires_at")), F.lit(NEVER)).alias("expires_us"))
    start = start.select("kv_key", F.lit(-1).cast("long").alias("seq"), F.lit(-NEVER).alias("reached_us"),
                         F.lit(SET).alias("action"), "expires_us", F.col("expires_us").alias("due_us"),
                         F.lit(NEVER).alias("due_seq"))
    steps = steps.unionByName(start)
    timed = steps.where((expires != NEVER) | (F.col("action") == EXPIRE)).select("kv_key").distinct()
    order = ["kv_key", "chunk", "seq"]
    chunked = (steps.join(timed, "kv_key", "left_semi").withColumn("chunk", F.shiftright("seq", CHUNK_BITS))
               .select(*order, "reached_us", "action", "due_us", "due_seq", "expires_us")
               .repartition("kv_key", "chunk").sortWithinPartitions(*order))
    summaries = chunked.mapInArrow(_summarise, SUMMARY)
    return (summaries.repartition("kv_key").sortWithinPartitions("kv_key", "chunk")
            .mapInArrow(lambda batches: _follow(batches, until_us, reached_us), PRESENT))
