"""Dialogues rendered from the view of each participant.

A conversation between several speakers yields one training text per speaker: in
it, that speaker is the assistant and everybody else a named user, and only what
the speaker says is to be learned.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitelens.functions.ordering import number_rows

START, END = "<|im_start|>", "<|im_end|>\n"
#: Longer dialogues are rendered in sections of so many turns.
SECTION_TURNS = 1000
#: Code points rendered before they are handed on.
BATCH_CHARS = 4 << 20


def render(turns: list[tuple[str | None, str | None]], speaker: str, at: int = 0) -> tuple[str, list[dict]]:
    """The dialogue with ``speaker`` as assistant, and the spans to learn.

    ``turns`` are (speaker, text) in order.  System turns stay as they are; a turn
    without a speaker is a user without a name.  Spans count code points from ``at``
    on and end behind the turn's end mark.  Marks inside a text are broken up by a space.
    """
    parts, spans = [], []
    for name, text in turns:
        role = "assistant" if name == speaker else "system" if name == "system" else f"user name={name}" if name else "user"
        head = f"{START}{role}\n"
        body = (text or "").replace("<|", "< |") + END
        if name == speaker:
            spans.append({"start": at + len(head), "end": at + len(head) + len(body)})
        parts += [head, body]
        at += len(head) + len(body)
    return "".join(parts), spans


def rotate_perspectives(
    messages: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", speaker_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per conversation, section and participant.

    Returns ``conv_col``, ``section``, ``speaker``, ``n_turns`` (of the section),
    ``rendered`` and ``learned`` (spans of start and end).  A dialogue of up to
    ``SECTION_TURNS`` turns is one section.  The sections of a longer one, put
    together in order, are the whole dialogue, and spans count from its start.
    Participants are all speakers of the conversation but ``system`` and null, also
    where they are silent in a section.  Rows repeated exactly are one turn; turns of
    one number follow each other by speaker and text, and those without a number
    come first.  Messages without a conversation are left out.
    """
    turns = messages.select(
        F.col(conv_col).alias("conversation"), F.col(turn_col).cast("long").alias("turn"), F.col(speaker_col).alias("speaker"), F.col(text_col).alias("text")
    ).filter("conversation is not null").distinct()
    numbered = number_rows(turns, ["conversation"], ["turn", "speaker", "text"], "place")
    numbered = numbered.withColumn("section", F.floor((F.col("place") - 1) / SECTION_TURNS).cast("long"))
    dialogues = numbered.groupBy("conversation", "section").agg(F.sort_array(F.collect_list(F.struct("place", "speaker", "text"))).alias("turns"))
    views = dialogues.join(_views(numbered), ["conversation", "section"]).select("conversation", "section", "turns", "views")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
        kinds = [pa.string(), pa.int64(), pa.string(), span]

        def rendered(batch: pa.RecordBatch, row: list[int], out: list[tuple]) -> pa.RecordBatch:
            made = [pa.array(column, kind) for column, kind in zip(zip(*out, strict=True), kinds, strict=True)]
            return pa.record_batch(
                [*(batch.column(k).take(pa.array(row, pa.int64())) for k in (0, 1)), *made],
                names=["conversation", "section", "speaker", "n_turns", "rendered", "learned"],
            )

        for batch in batches:
            row, out, held = [], [], 0
            for i in range(batch.num_rows):
                said = [(t["speaker"], t["text"]) for t in batch.column(2)[i].as_py()]
                for view in batch.column(3)[i].as_py():
                    row.append(i)
                    out.append((view["speaker"], len(said), *render(said, view["speaker"], view["start"])))
                    held += len(out[-1][2])
                    if held > BATCH_CHARS:
                        yield rendered(batch, row, out)
                        row, out, held = [], [], 0
            if out:
                yield rendered(batch, row, out)

    kind = views.schema["conversation"].dataType.simpleString()
    return views.mapInArrow(
        run, f"conversation {kind}, section long, speaker string, n_turns long, rendered string, learned array<struct<start: long, end: long>>"
    ).withColumnRenamed("conversation", conv_col)


def _views(numbered: DataFrame) -> DataFrame:
    """Per conversation and section, every participant of the conversation with the
    ``start`` of the section in the dialogue rendered for them."""
    name = F.coalesce(F.col("speaker"), F.lit(""))
    role = F.when(name == "system", 6).when(name == "", 4).otherwise(F.char_length(name) + len("user name="))
    body = F.char_length(F.replace(F.coalesce(F.col("text"), F.lit("")), F.lit("<|"), F.lit("< |")))
    size = (role + body + len(START + "\n" + END)).cast("long")
    said = numbered.groupBy("conversation", "section", "speaker").agg(F.sum(size).alias("size"), F.count("*").alias("own"))
    sections = said.groupBy("conversation", "section").agg(F.sum("size").alias("size"))
    speakers = said.filter("speaker not in ('', 'system')").select("conversation", "speaker").distinct()
    seen = sections.join(speakers, "conversation").join(said.drop("size"), ["conversation", "section", "speaker"], "left")
    # In their own turns the participant is "assistant" instead of a named user.
    shorter = F.coalesce("own", F.lit(0)) * (F.char_length("speaker") + len("user name=") - len("assistant"))
    earlier = Window.partitionBy("conversation", "speaker").orderBy("section").rowsBetween(Window.unboundedPreceding, -1)
    placed = seen.withColumn("start", F.coalesce(F.sum(F.col("size") - shorter).over(earlier), F.lit(0)).cast("long"))
    return placed.groupBy("conversation", "section").agg(F.sort_array(F.collect_list(F.struct("speaker", "start"))).alias("views"))
