"""Format multimodal conversations as training text with a loss mask and an attachment list, without Python UDFs.

Each turn is rendered as ``<|im_start|>role\\ncontent<|im_end|>\\n``. All special tokens start with ``<|``. That
sequence is escaped with a backslash in roles and text, so user input cannot inject a special token.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oreline.llm.columns import (
    extract_span_texts,
    let,
    text_or_empty,
    prefix_scan,
    total,
)
from oreline.operators.joins import join_null_safe, prepare_lookup, with_join_hint
from oreline.operators.ranking import add_global_rank
from oreline.scratch import stored

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TURNS_PER_SEGMENT = 1024

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
PART_TYPE = (
    f"struct<{', '.join(f'{name}: {dtype}' for name, dtype in PART_FIELDS.items())}>"
)


def escape(text: Column) -> Column:
    """Backslash-escape backslashes, pipes after ``<``, and a leading pipe, which may follow ``<`` once concatenated."""
    return F.regexp_replace(text_or_empty(text), r"\\|\|(?<![^<]\|)", r"\\$0")


def unescape(text: Column) -> Column:
    """Reverse ``escape``."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def text_parts(text: Column) -> Column:
    """Wrap plain text in a single-element array of ``PART_TYPE``."""
    values = {"type": F.lit("text"), "text": text}
    fields = (
        values.get(name, F.lit(None)).cast(dtype).alias(name)
        for name, dtype in PART_FIELDS.items()
    )
    return F.array(F.struct(*fields))


def _make_fragment(
    text: Column,
    include_in_loss: Column | None = None,
    attachment: Column | None = None,
) -> Column:
    """Build an output fragment: a struct of its text, its loss mask flag and the attachment it represents, if any."""
    null_attachment = F.lit(None).cast(
        "struct<kind: string, uri: string, tokens: bigint>"
    )
    return F.struct(
        text.alias("text"),
        (F.lit(False) if include_in_loss is None else include_in_loss).alias("trained"),
        (null_attachment if attachment is None else attachment).alias("attachment"),
    )


@dataclass(frozen=True)
class PartVisitor:
    """Converts each part type to a fragment. The fields configure how many tokens a model expands a placeholder to.

    A missing or non-positive size counts as one tile, second or page.
    """

    tile_pixels: int = 512
    tokens_per_tile: int = 256
    tokens_per_second: int = 25
    tokens_per_page: int = 768

    def visit(self, part: Column, include_in_loss: Column) -> Column:
        """Convert a part to a fragment. Parts with an unknown or null type are treated as text."""
        part_type = part["type"]
        return (
            F.when(part_type == "image", self.visit_image(part))
            .when(part_type == "audio", self.visit_audio(part))
            .when(part_type == "document", self.visit_document(part))
            .otherwise(self.visit_text(part, include_in_loss))
        )

    def visit_text(self, part: Column, include_in_loss: Column) -> Column:
        """Return a fragment containing the escaped text."""
        return _make_fragment(escape(part["text"]), include_in_loss)

    def visit_image(self, part: Column) -> Column:
        """Return an ``<|image|>`` placeholder with a token count based on the tiles needed to cover the image."""
        tile_count = _to_positive_count(
            part["width"] / self.tile_pixels
        ) * _to_positive_count(part["height"] / self.tile_pixels)
        return _make_placeholder("image", part, tile_count * self.tokens_per_tile)

    def visit_audio(self, part: Column) -> Column:
        """Return an ``<|audio|>`` placeholder with a token count based on the duration in seconds, rounded up."""
        return _make_placeholder(
            "audio", part, _to_positive_count(part["seconds"]) * self.tokens_per_second
        )

    def visit_document(self, part: Column) -> Column:
        """Return a ``<|document|>`` placeholder with a token count based on the number of pages."""
        return _make_placeholder(
            "document", part, _to_positive_count(part["pages"]) * self.tokens_per_page
        )


def _to_positive_count(size: Column) -> Column:
    return F.greatest(F.ceil(size).try_cast("int"), F.lit(1)).cast("long")


def _make_placeholder(kind: str, part: Column, token_count: Column) -> Column:
    attachment = F.struct(
        F.lit(kind).alias("kind"), part["uri"].alias("uri"), token_count.alias("tokens")
    )
    return _make_fragment(F.lit(f"<|{kind}|>"), attachment=attachment)


def format_conversations(
    turns_df: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    target_role: str = "assistant",
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts`` (an array of ``PART_TYPE``) as training text.

    Returns ``conv_id``, ``segment``, the formatted ``text``, the ``loss_spans`` covering the text of ``target_role``,
    the ordered ``attachments`` (kind, uri, tokens and placeholder span), and their total ``attachment_tokens``. Span
    offsets are in code points. To bound task memory, each range of ``turns_per_segment`` turn numbers becomes a
    separate row; concatenating the segments in order yields the full conversation. If duplicate or null turn numbers
    push a segment over that row limit, the conversation is segmented by row rank instead.

    Rows are ordered by turn (nulls last), then by role and content; duplicates are kept. A null role, text or parts
    array is treated as empty. Rows with null ids form one conversation. Other columns are ignored, and empty input
    produces empty output.
    """
    role = text_or_empty("role")
    header = F.concat(
        F.lit(TURN_START),
        F.replace(escape(role), F.lit("\n"), F.lit("\\\n")),
        F.lit("\n"),
    )
    content = F.transform(
        F.coalesce("parts", F.array()),
        lambda part: visitor.visit(part, role == target_role),
    )
    fragments = F.concat(
        F.array(_make_fragment(header)),
        content,
        F.array(_make_fragment(F.lit(f"{TURN_END}\n"))),
    )
    rendered_df = turns_df.select(
        "conv_id",
        _segment_index(turns_per_segment).alias("segment"),
        F.struct(_turn_position().alias("place"), fragments.alias("fragments")).alias(
            "turn"
        ),
    )
    sizes_df = rendered_df.groupBy("conv_id", "segment").count()
    oversized_df = stored(
        sizes_df.filter(F.col("count") > turns_per_segment)
        .select("conv_id")
        .distinct(),
        "crowded",
    )
    if not oversized_df.isEmpty():
        oversized_df = with_join_hint(oversized_df)
        regular_df, skewed_df = (
            join_null_safe(rendered_df, oversized_df, ["conv_id"], how)
            for how in ("anti", "semi")
        )
        rendered_df = regular_df.unionByName(
            _resegment_by_rank(skewed_df, turns_per_segment)
        )
    segments_df = rendered_df.groupBy("conv_id", "segment").agg(
        F.collect_list("turn").alias("turns")
    )
    assembled = let(F.flatten(F.sort_array("turns")["fragments"]), _assemble_fragments)
    return segments_df.select("conv_id", "segment", F.inline(F.array(assembled)))


def find_segmented_conversations(
    turns_df: DataFrame, turns_per_segment: int = TURNS_PER_SEGMENT
) -> DataFrame:
    """Return each ``conv_id``, including null, that ``format_conversations`` splits into multiple rows.

    No text columns are read.
    """
    segment = _segment_index(turns_per_segment)
    is_segmented = (F.min(segment) < F.max(segment)) | (
        F.count("*") > turns_per_segment
    )
    return (
        turns_df.groupBy("conv_id")
        .agg(is_segmented.alias("several"))
        .filter("several")
        .select("conv_id")
    )


def _resegment_by_rank(rendered_df: DataFrame, turns_per_segment: int) -> DataFrame:
    """Reassign segments by row rank. A unique row id lets the sort spread even identical rows across partitions."""
    indexed_df = stored(
        rendered_df.withColumn("serial", F.monotonically_increasing_id()),
        "crowded-turns",
    )
    ranked_df = add_global_rank(
        indexed_df, [F.col("conv_id"), F.col("turn"), F.col("serial")]
    )
    first_ranks_df = prepare_lookup(
        ranked_df.groupBy("conv_id").agg(F.min("rank_no").alias("first_rank"))
    )
    segment = F.floor((F.col("rank_no") - F.col("first_rank")) / turns_per_segment)
    return join_null_safe(ranked_df, first_ranks_df, ["conv_id"]).select(
        "conv_id", segment.alias("segment"), "turn"
    )


def _turn_position() -> Column:
    return F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1))


def _segment_index(turns_per_segment: int) -> Column:
    return F.floor(_turn_position() / turns_per_segment)


def _assemble_fragments(fragments: Column) -> Column:
    def build_segment(offsets: Column) -> Column:
        def get_span(i: Column) -> list[Column]:
            return [offsets[i].alias("start"), offsets[i + 1].alias("end")]

        def build_attachment(fragment: Column, i: Column) -> Column:
            fields = (
                fragment["attachment"][name].alias(name)
                for name in ("kind", "uri", "tokens")
            )
            return F.when(
                fragment["attachment"].isNotNull(), F.struct(*fields, *get_span(i))
            )

        loss_spans = F.transform(
            fragments,
            lambda fragment, i: F.when(fragment["trained"], F.struct(*get_span(i))),
        )
        return F.struct(
            F.array_join(fragments["text"], "").alias("text"),
            F.array_compact(loss_spans).alias("loss_spans"),
            F.array_compact(F.transform(fragments, build_attachment)).alias(
                "attachments"
            ),
            total(F.array_compact(fragments["attachment"]["tokens"])).alias(
                "attachment_tokens"
            ),
        )

    return let(
        prefix_scan(
            F.transform(fragments, lambda fragment: F.length(fragment["text"]))
        ),
        build_segment,
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text into turns with unescaped ``role`` and ``text``. Placeholders remain in the text."""
    turn_pattern = rf"(?s)\Q{TURN_START}\E((?:[^\\\n]++|\\.)*+)\n(.*?)\Q{TURN_END}\E\n"
    roles, texts = (
        F.regexp_extract_all(text, F.lit(turn_pattern), group) for group in (1, 2)
    )
    return F.zip_with(
        roles,
        texts,
        lambda role, body: F.struct(
            unescape(role).alias("role"), unescape(body).alias("text")
        ),
    )


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Concatenate the text covered by ``loss_spans`` without separators and unescape it."""
    return unescape(F.array_join(extract_span_texts(text, loss_spans), ""))
