"""Recover who speaks in transcripts and render them as chat turns.

A hidden Markov model has the speakers as states. A role that the table gives settles a whole turn. In other
turns a marker at the start of a line settles its speaker; of other lines the model sees the form. Viterbi's algorithm finds the likeliest speakers of a whole
conversation. Long conversations are cut into segments: the best score from each speaker
before a segment to each at its end is a small matrix, and these matrices chain up,
so that no task needs all lines of a conversation.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from astrolabe.llm.text import beside
from astrolabe.session import materialize

ROLES = ("system", "user", "assistant", "tool")
#: Names that transcripts give to speakers, by role.
NAMES = {
    "system": ("system", "instructions"),
    "user": ("user", "human", "customer", "question", "q"),
    "assistant": ("assistant", "ai", "bot", "agent", "answer", "a"),
    "tool": ("tool",),
}
SPEAKER = {name: ROLES.index(role) for role, names in NAMES.items() for name in names}
MARKER = re.compile(rf"\s*(?:#+\s*|<\|?|\[|\*\*)?({'|'.join(SPEAKER)})(?:\|?>|\]|\*\*)?\s*:\s*", re.IGNORECASE)
#: Chance that a line without a marker is by the speaker of the line before.
STAY = 0.995
#: Least share of every step between speakers and of every form, however many turns are counted.
LEAST = 0.01
#: Most turns of a segment.
SEGMENT = 1024
FORMS = 8
#: Row of a conversation's start among the speakers.
NOBODY = len(ROLES)


def line_form(line: str) -> int:
    """Length and kind of a line as one of ``FORMS`` numbers."""
    return 2 * min(3, len(line) // 80) + line.rstrip().endswith("?")


class Model:
    """Log chances: ``step`` from a turn's speaker (or nobody, the last row) to the next, ``form`` by speaker and form."""

    def __init__(self, steps: np.ndarray, forms: np.ndarray):
        self.step, self.form = (np.log(LEAST + (1 - LEAST * x.shape[1]) * (x + 1) / (x + 1).sum(1, keepdims=True))
                                for x in (steps, forms))
        other, roles = (1 - STAY) / (NOBODY - 1), np.eye(NOBODY)
        self.same = np.log(other + roles * (STAY - other))
        self.marker = np.where(roles > 0, 0.0, -np.inf)

    def lines(self, turn: dict) -> list[tuple[str, np.ndarray, np.ndarray]]:
        """(text, chances of a step to it, chances of what is seen) for each line of a turn, without markers.

        A turn whose role is given is one piece, and its text stays as it is.
        """
        given, text = SPEAKER.get((turn["marker"] or "").strip().lower()), turn["text"] or ""
        if given is not None:
            return [(text, self.step, self.marker[:, given])]
        out = []
        for i, line in enumerate(text.split("\n")):
            found, seen = MARKER.match(line), self.form[:, line_form(line)]
            if found:
                out.append((line[found.end():], self.step, seen + self.marker[:, SPEAKER[found[1].lower()]]))
            else:
                out.append((line, self.same if i else self.step, seen))
        return out

    def transfer(self, turns: list[dict]) -> np.ndarray:
        """Best score from each speaker (or nobody) before the turns, by row, to each at their end."""
        best = np.where(np.eye(NOBODY + 1) > 0, 0.0, -np.inf)
        for turn in turns:
            for _, step, seen in self.lines(turn):
                best = (best[:, :, None] + step[:best.shape[1]]).max(1) + seen
        return best


def likeliest(steps: list[tuple[np.ndarray, np.ndarray]], before: int = NOBODY, end: int | None = None) -> list[int]:
    """Viterbi path over (step, seen) from the speaker in front, who comes first; ``end`` fixes the last one."""
    back, best = [], np.where(np.arange(NOBODY + 1) == before, 0.0, -np.inf)
    for step, seen in steps:
        ways = best[:, None] + step[:len(best)]
        back.append(ways.argmax(0))
        best = ways.max(0) + seen
    path = [int(best.argmax()) if end is None else end]
    for ways in reversed(back):
        path.append(int(ways[path[-1]]))
    return path[::-1]


def train(turns: DataFrame) -> Model:
    """Count steps between speakers and line forms over all turns whose role is given, by whichever name."""
    role = F.coalesce(*(F.when(F.col("marker").isin(*names), role) for role, names in NAMES.items()))
    known = turns.withColumn("marker", role).where("marker IS NOT NULL")
    inside = known.select("marker", F.lag("marker").over(
        Window.partitionBy("conversation", "segment").orderBy("at")).alias("before")).where("before IS NOT NULL")
    ends = known.groupBy("conversation", "segment").agg(
        F.min_by("marker", "at").alias("marker"), F.max_by("marker", "at").alias("last"))
    between = ends.select("marker", F.lag("last").over(
        Window.partitionBy("conversation").orderBy("segment")).alias("before"))
    steps = inside.unionByName(between).groupBy("before", "marker").count().collect()
    form = F.least(F.lit(3), F.floor(F.char_length("line") / 80)) * 2 + F.rtrim("line").endswith("?").cast("int")
    forms = (known.select("marker", F.explode(F.split("text", "\n")).alias("line"))
             .groupBy("marker", form.cast("int").alias("form")).count().collect())
    t, f = np.zeros((NOBODY + 1, NOBODY)), np.zeros((NOBODY, FORMS))
    for before, after, n in steps:
        t[NOBODY if before is None else ROLES.index(before), ROLES.index(after)] += n
    for role, number, n in forms:
        f[ROLES.index(role), number] += n
    return Model(t, f)


def segmented(turns: DataFrame) -> DataFrame:
    """Add ``at``, which grows with a turn's place in its conversation, and ``segment``.

    All turns are sorted by many tasks and cut by their places, so a segment is small whatever the turn numbers are.
    """
    placed = turns.withColumn("row", F.monotonically_increasing_id()).orderBy(
        "conversation", "turn", "text", "marker", "row").drop("row")
    return materialize(placed.withColumn("at", F.monotonically_increasing_id())).withColumn(
        "segment", F.expr(f"at div {SEGMENT}"))


def _function(run, kind: str, *columns: Column) -> Column:
    def rows(a: pa.Array, b: pa.Array, c: pa.Array) -> pa.Array:
        return run(zip(a.to_pylist(), b.to_pylist(), c.to_pylist()))
    return F.arrow_udf(rows, kind).asNondeterministic()(*columns)


def format_chats(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", text: str = "text",
                 marker: str = "role") -> DataFrame:
    """Roles and canonical text of all turns.

    ``turns`` has pieces of transcripts in order; ``marker`` may name a piece's speaker, who then has all of its text. Lines
    of other pieces may begin with a speaker (``User:``). Returns the conversation, turn, ``role`` (speaker of the first line), ``messages``
    (role and text of each change of speaker) and ``rendered``, with ``<|role|>`` before each message and
    ``<|end|>`` after it.

    A missing or empty text is one empty line. Missing and unknown markers leave the decision to the
    neighbours. Turns of equal number are ordered by text and marker; repeated rows are repeated turns. Rows
    without a conversation form one.
    """
    rows = segmented(turns.select(
        F.col(conversation).alias("conversation"), F.col(turn).cast("long").alias("turn"), F.col(text).alias("text"),
        F.lower(F.trim(F.col(marker))).alias("marker")))
    model = train(rows)

    def transfers(values) -> pa.Array:
        made = [model.transfer(own).ravel().tolist() for own, _, _ in values]
        return pa.array(made, pa.list_(pa.float64()))

    def borders(values) -> pa.Array:
        """Speakers at the segments' ends, by the path over the segments' matrices."""
        made = []
        for own, _, _ in values:
            steps = [(np.array(s["transfer"]).reshape(NOBODY + 1, NOBODY), np.zeros(NOBODY)) for s in own]
            path = likeliest(steps)
            made.append([{"segment": s["segment"], "before": a, "end": b} for s, a, b in zip(own, path, path[1:])])
        return pa.array(made, pa.list_(pa.struct([("segment", pa.int64()), ("before", pa.int32()), ("end", pa.int32())])))

    def render(values) -> pa.Array:
        made = []
        for own, before, end in values:
            lines = [model.lines(t) for t in own]
            steps = [(step, seen) for turn_lines in lines for _, step, seen in turn_lines]
            path = likeliest(steps, NOBODY if before is None else before, end)[1:]
            at, out = 0, []
            for t, turn_lines in zip(own, lines):
                messages: list[dict] = []
                for line, _, _ in turn_lines:
                    role = ROLES[path[at]]
                    at += 1
                    if messages and messages[-1]["role"] == role:
                        messages[-1]["text"] += "\n" + line
                    else:
                        messages.append({"role": role, "text": line})
                out.append({"turn": t["turn"], "role": messages[0]["role"], "messages": messages, "rendered": "".join(
                    f"<|{m['role']}|>\n{m['text']}\n<|end|>\n" for m in messages)})
            made.append(out)
        message = pa.struct([("role", pa.string()), ("text", pa.string())])
        return pa.array(made, pa.list_(pa.struct([("turn", pa.int64()), ("role", pa.string()),
                                                  ("messages", pa.list_(message)), ("rendered", pa.string())])))

    none = F.lit(None).cast("int")
    segments = materialize(rows.groupBy("conversation", "segment").agg(F.sort_array(F.collect_list(F.struct(
        "at", "turn", "text", "marker"))).alias("turns")))
    several = beside(segments.groupBy("conversation").count().where("count > 1").select("conversation"))
    long = segments.join(several, segments["conversation"].eqNullSafe(several["conversation"]), "left_semi")
    chained = (long.select("conversation", "segment", _function(transfers, "array<double>", "turns", none, none).alias("transfer"))
               .groupBy("conversation").agg(F.sort_array(F.collect_list(F.struct("segment", "transfer"))).alias("s"))
               .select(F.col("conversation").alias("c"), F.inline(_function(
                   borders, "array<struct<segment:long,before:int,end:int>>", "s", none, none)))
               .withColumnRenamed("segment", "g"))
    kind = "array<struct<turn:long,role:string,messages:array<struct<role:string,text:string>>,rendered:string>>"
    both = segments["conversation"].eqNullSafe(F.col("c")) & (F.col("segment") == F.col("g"))
    return segments.join(chained, both, "left").select(
        F.col("conversation").alias(conversation), F.inline(_function(render, kind, "turns", "before", "end")))
