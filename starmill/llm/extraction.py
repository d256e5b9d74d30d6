"""Extract the main text of web pages by inferring each host's template.

Tokens that a template emits together occur equally often on every page of a host, so they share an
occurrence vector and form an equivalence class (Arasu and Garcia-Molina, "Extracting Structured
Data from Web Pages", 2003). Large, frequent classes that are consistently ordered and nested form
the template. Other tokens fill its slots; the container of the fullest slots holds the main text.

Vectors are compared by a checksum that is summed across pages, so all pages of a host contribute
without being shuffled to a single task.
"""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrays_zip,
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    lower,
    nullif,
    regexp_extract,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from starmill.llm.batches import (
    apply_text_udf,
    slice_text_batches,
    to_python,
    configure_arrow_batch_size,
)
from starmill.llm.columns import text_or_empty
from starmill.llm.html_tokens import tokenise
from starmill.llm.page_template import MAIN_SLOT_SHARE, Template
from starmill.operators.joins import look_up
from starmill.storage.scratch import materialize

MIN_PAGES = 3
MIN_SHARE_OF_PAGES = 0.1

# A class that leaves less than this share of its pages' text is a duplicate article, not a template.
_MIN_RETAINED_TEXT_SHARE = 0.1
_MAX_MISPLACED_SHARE = 0.2


def extract_host(url_col: str = "url") -> Column:
    """Return the lowercase host, or null if the URL has none."""
    host = regexp_extract(
        col(url_col).cast("string"), r"^[^/?#]*//(?:[^/?#]*@)?([^/?#:]*)", 1
    )
    return nullif(lower(host), lit(""))


def infer_templates(pages: DataFrame) -> DataFrame:
    """Return the valid `classes` and `main_slots` (best first) of each `host` with a template."""
    configure_arrow_batch_size(pages.sparkSession)
    with_host = pages.select(
        extract_host().alias("host"), xxhash64("page_id").alias("page"), "html"
    )
    with_outline = with_host.where("host IS NOT NULL").withColumn(
        "outline", _page_outline()
    )
    outlines = materialize(with_outline.select("host", "page", "outline.*"), "outlines")
    candidates = materialize(_find_equivalence_classes(outlines), "classes")
    sequences = look_up(
        outlines.select("host", "roles", "kinds", "sizes"), candidates, "host"
    )
    slot_stats = (
        sequences.mapInArrow(
            _compute_slot_stats, "host string, key bigint, pages bigint, weight double"
        )
        .groupBy("host", "key", col("weight").isNotNull())
        .agg(
            F.sum("pages").alias("pages"),
            (F.sum("weight") / F.sum("pages")).alias("weight"),
        )
        .groupBy("host")
        .agg(
            sort_array(collect_list(struct("weight", "key", "pages")), False).alias(
                "found"
            )
        )
    )

    def drop_misplaced_roles(token_class: Column) -> Column:
        max_pages = _MAX_MISPLACED_SHARE * token_class["pages"]
        misplaced = F.filter(
            "found", lambda stat: stat["weight"].isNull() & (stat["pages"] > max_pages)
        )
        return token_class.withField(
            "roles", array_except(token_class["roles"], misplaced["key"])
        )

    min_weight = MAIN_SLOT_SHARE * col("found")[0]["weight"]
    templates = candidates.join(slot_stats, "host").select(
        "host",
        transform("classes", drop_misplaced_roles).alias("classes"),
        F.filter("found", lambda stat: stat["weight"] > min_weight)["key"].alias(
            "main_slots"
        ),
    )
    return materialize(templates, "templates")


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return `page_id`, `url` and the main `text` extracted from each row's full `html`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. `templates` are inferred from `pages` by default. A page without a host or
    template falls back to its own slots. Null or empty HTML yields an empty string. Duplicate rows
    are preserved, other columns are ignored, and empty input yields an empty result.
    """
    configure_arrow_batch_size(pages.sparkSession)
    templates = infer_templates(pages) if templates is None else templates
    prepared_pages = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        extract_host().alias("host"),
        text_or_empty("html").alias("text"),
    )
    return look_up(prepared_pages, templates, "host", "left").mapInArrow(
        _extract_text_batches, "page_id bigint, url string, text string"
    )


def _page_outline() -> Column:
    """Return a page's tokens without text, plus each distinct token's count and first position."""
    schema = (
        "roles array<bigint>, kinds binary, sizes array<int>, total bigint, "
        "firsts array<int>, counts array<int>"
    )
    arrow_type = to_arrow_type(DataType.fromDDL(schema))

    def build_outline(html: str) -> tuple:
        tokens = tokenise(html)
        roles = [token.role for token in tokens]
        sizes = [len(token.text) for token in tokens]
        first_positions = {
            role: position for position, role in reversed(list(enumerate(roles)))
        }
        counts = Counter(roles)
        kinds = bytes(token.kind for token in tokens)
        return (
            roles,
            kinds,
            sizes,
            sum(sizes),
            [*map(first_positions.get, counts)],
            [*counts.values()],
        )

    def build_outlines(pages: pa.Array) -> pa.Array:
        return pa.array([build_outline(html) for html in to_python(pages)], arrow_type)

    return apply_text_udf(build_outlines, schema, "html")


def _find_equivalence_classes(outlines: DataFrame) -> DataFrame:
    """Return each host's large, frequent classes, at most ten average pages' worth of tokens."""
    occurrences = outlines.select(
        "*", inline(arrays_zip("firsts", "counts")).alias("at", "n")
    )
    stats_by_count = occurrences.groupBy(
        "host", expr("roles[at] AS role"), expr("sizes[at] AS size"), "n"
    ).agg(
        count("*").alias("pages"),
        F.sum(F.hash("page", "n")).alias("vector"),
        F.sum("at").alias("at"),
        F.sum("total").alias("total"),
    )
    token_stats = stats_by_count.groupBy("host", "role", "size").agg(
        *(F.sum(name).alias(name) for name in ("pages", "vector", "at", "total")),
        F.sum(col("pages") * col("n") * col("size")).alias("text"),
        (F.max("pages") >= (1 - MIN_SHARE_OF_PAGES) * F.sum("pages")).alias(
            "is_steady"
        ),
    )
    host_page_counts = materialize(
        outlines.groupBy("host").agg(count("*").alias("host_pages")), "hosts"
    )
    frequent_tokens = materialize(
        token_stats.where(col("pages") >= MIN_PAGES), "tokens"
    )
    classes = (
        look_up(frequent_tokens, host_page_counts, "host")
        .where(col("pages") >= MIN_SHARE_OF_PAGES * col("host_pages"))
        .groupBy("host", "vector", "pages", "total", "is_steady")
        .agg(
            sort_array(collect_list(struct("at", "role")))["role"].alias("roles"),
            (F.min("size") == 0).alias("has_markup"),
            F.sum("text").alias("text"),
        )
        .where(
            col("has_markup")
            & (col("text") <= (1 - _MIN_RETAINED_TEXT_SHARE) * col("total"))
        )
    )
    sorted_classes = sort_array(collect_list(struct("roles", "is_steady", "pages")))
    return classes.groupBy("host").agg(sorted_classes.alias("classes"))


def _decode_templates(
    batch: pa.RecordBatch, *columns: str
) -> Iterator[tuple[str, Template]]:
    """Yield each row's host and template, decoding each template once per batch."""
    templates_by_host: dict[str, Template] = {}
    for row_index, host in enumerate(to_python(batch["host"])):
        if host not in templates_by_host:
            templates_by_host[host] = Template(
                *(batch[name][row_index].as_py() for name in columns)
            )
        yield host, templates_by_host[host]


def _compute_slot_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield page count and weight per template slot, and page count (null weight) per misplaced role."""
    schema = pa.schema(
        {
            "host": pa.string(),
            "key": pa.int64(),
            "pages": pa.int64(),
            "weight": pa.float64(),
        }
    )
    for batch in batches:
        misplaced_counts, page_counts, weights = Counter(), Counter(), Counter()
        columns = (to_python(batch[name]) for name in ("roles", "kinds", "sizes"))
        for (host, template), roles, kinds, sizes in zip(
            _decode_templates(batch, "classes"), *columns
        ):
            roles = roles.tolist()
            misplaced_counts.update(
                {(host, role) for role in template.misplaced(roles)}
            )
            slots = [
                s for s in template.slots(roles, kinds, sizes.tolist()) if s.is_known
            ]
            page_counts.update({(host, slot.key) for slot in slots})
            for slot in slots:
                weights[host, slot.key] += slot.weight
        rows = [(*key, n, None) for key, n in misplaced_counts.items()]
        rows += [(*key, n, weights[key]) for key, n in page_counts.items()]
        yield pa.RecordBatch.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        pages = zip(
            _decode_templates(batch, "classes", "main_slots"), to_python(batch["text"])
        )
        texts = [template.main_text(tokenise(html)) for (_, template), html in pages]
        yield pa.record_batch(
            {"page_id": batch["page_id"], "url": batch["url"], "text": texts}
        )
