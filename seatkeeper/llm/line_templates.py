"""Drop lines whose template recurs across documents, using only built-in Spark functions.

Lines are parsed like log messages, with a fixed-depth parse tree (He et al., 2017):

1. Tokens containing a digit, `@` or `://` are masked as variables (`<*>`), unless that would mask the whole line.
2. Each line is routed to a leaf by its token count and then its leading tokens.
3. Within a leaf, the support of each remaining token is the number of documents that have it at that position.
   The support reached by most of a line's tokens is its cluster size, and tokens with less support are masked too.
   Unlike incremental merging, this produces the same templates regardless of input order or leaf size.
4. A line whose cluster is too small is treated as unmatched and becomes its own template.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    array_remove,
    array_size,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    first,
    flatten,
    get,
    inline,
    lit,
    octet_length,
    posexplode,
    replace,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from seatkeeper.llm.columns import (
    pack_passthrough_columns,
    doc_key,
    let,
    unpack_passthrough_columns,
    text_or_empty,
)
from seatkeeper.operators.combine import union_all
from seatkeeper.operators.lookup import Lookup
from seatkeeper.operators.scratch import stored

WILDCARD = "<*>"
_VARIABLE = r"[0-9@]|://"


@dataclass(frozen=True)
class TemplateTree:
    """Parse tree settings and recurrence thresholds.

    The first `depth` tokens select the leaf, and a `similarity` fraction of the remaining tokens must be constant.

    `min_docs` is the minimum document count for both a cluster and a recurring template. Lines with at least
    `long_tokens` unmasked tokens are unlikely to repeat by chance, so they need only `min_long_docs` documents.
    """

    depth: int = 2
    similarity: float = 0.6
    min_docs: int = 5
    long_tokens: int = 10
    min_long_docs: int = 2


def drop_recurring_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree(), *, keep_first: bool = False
) -> DataFrame:
    """Return every row with recurring lines removed from `text`, adding `n_lines` (before removal) and `n_dropped`.

    With `keep_first`, each template's lines are kept in the document with the lowest `doc_id`, so one copy of
    heavily duplicated text remains. That document always keeps long lines shared by fewer than `min_docs` documents.

    Lines are split on LF, and blank lines are never dropped. Null text stays null.
    Rows with the same `doc_id` and `text` count as one document and get the same result. A null `doc_id` is
    treated as a regular ID and sorts first.
    """
    parsed, _ = _assign_templates(docs, tree)
    should_keep_first = lit(keep_first) | (col("n_docs") < tree.min_docs)
    recurring = _filter_recurring_lines(parsed, tree).filter(
        ~should_keep_first | (col("doc") != col("first_doc"))
    )
    lines_to_drop = recurring.groupBy("doc").agg(
        sort_array(collect_set("line_no")).alias("dropped")
    )
    joined = docs.select(doc_key(), pack_passthrough_columns(docs)).join(
        lines_to_drop, "doc", "left"
    )

    text = col("row.text")
    dropped = col("dropped")
    n_lines = octet_length(text) - octet_length(replace(text, lit("\n"))) + 1
    cleaned_text = let(F.split(text, "\n"), lambda lines: _remove_lines(lines, dropped))
    return unpack_passthrough_columns(
        joined,
        text=when(dropped.isNull(), text).otherwise(cleaned_text),
        n_lines=coalesce(n_lines, lit(0)).cast("bigint"),
        n_dropped=coalesce(array_size(dropped), lit(0)).cast("bigint"),
    )


def find_recurring_templates(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return each `template` that `drop_recurring_lines` removes, with its `n_docs` and one `example` line."""
    parsed, generalised = _assign_templates(docs, tree)
    first_occurrence = F.min(struct("doc", "line_no")).alias("at")
    recurring = (
        _filter_recurring_lines(parsed, tree)
        .groupBy("template_id", "n_docs")
        .agg(first_occurrence)
    )
    examples = _with_line_text(docs, recurring).join(generalised, "template_id", "left")
    template = coalesce("template", array_join(_tokenize_and_mask(col("line")), " "))
    return examples.select(
        template.alias("template"), "n_docs", col("line").alias("example")
    )


def _tokenize_and_mask(line: Column) -> Column:
    """Split a line into tokens and mask the variable ones."""

    def split(separator: str) -> Column:
        return array_remove(F.split(line, separator), "")

    def mask_variables(tokens: Column) -> Column:
        def restore_if_all_masked(masked: Column) -> Column:
            return when(F.size(array_remove(masked, WILDCARD)) > 0, masked).otherwise(
                tokens
            )

        masked = transform(
            tokens,
            lambda token: when(token.rlike(_VARIABLE), WILDCARD).otherwise(token),
        )
        return let(masked, restore_if_all_masked)

    # Fast path: most lines have no variables and no whitespace other than spaces, which one regex check detects.
    return when(
        line.rlike(r"[\t-\r/0-9@]"), let(split(r"\s"), mask_variables)
    ).otherwise(split(" "))


def _assign_templates(
    docs: DataFrame, tree: TemplateTree
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate recurring lines with their `template_id`, and the `template` for each generalised ID.

    Lines are shuffled as hashes of their leaf and their shape (the sequence of tokens after masking).
    """
    numbered = docs.select(doc_key(), text_or_empty().alias("text"))
    numbered = numbered.select(
        "doc", posexplode(F.split("text", "\n")).alias("line_no", "line")
    )

    def route(tokens: Column) -> Column:
        leaf = xxhash64(F.size(tokens), F.slice(tokens, 1, tree.depth))
        is_long = (F.size(array_remove(tokens, WILDCARD)) >= tree.long_tokens).alias(
            "long"
        )
        return struct(
            leaf.alias("leaf"),
            when(F.size(tokens) > 0, xxhash64(tokens)).alias("shape"),
            is_long,
        )

    hashed = numbered.select(
        "doc",
        "line_no",
        inline(transform(array(_tokenize_and_mask(col("line"))), route)),
    )
    lines = stored(hashed.filter(col("shape").isNotNull())).rows

    per_doc = lines.groupBy("leaf", "shape", "long", "doc").agg(
        F.min("line_no").alias("line_no")
    )
    # Any document with this shape works as the example, since they all yield the same tokens.
    example_aggs = [
        first(name).alias(name.rpartition(".")[2])
        for name in ("doc.id", "doc.content", "line_no")
    ]
    shapes = stored(
        per_doc.groupBy("leaf", "shape", "long").agg(
            count("*").alias("n_docs"), *example_aggs
        )
    ).rows
    generalised = stored(_generalise_templates(docs, shapes, tree)).rows

    # An ungeneralised shape is its own template. It can recur alone or together with shapes that generalise to it.
    frequent = (
        shapes.filter(_is_recurring(tree))
        .select("shape")
        .union(generalised.select("template_id"))
    )
    id_lookup = union_all([frequent, generalised.drop("template")]).groupBy("shape")
    id_lookup = Lookup.stored(
        id_lookup.agg(coalesce(F.max("template_id"), "shape").alias("template_id")),
        ["shape"],
    )
    parsed = id_lookup.attach(lines.drop("leaf"), "inner", spread_by="doc").drop(
        "shape"
    )
    return stored(parsed).rows, generalised.drop("shape").distinct()


def _generalise_templates(
    docs: DataFrame, shapes: DataFrame, tree: TemplateTree
) -> DataFrame:
    """Return a `template` for each shape where token support within the leaf reveals additional variables."""
    # Skip leaves with a single shape or too few documents for any constant token: they have nothing to generalise.
    leaves = shapes.groupBy("leaf").agg(
        count("*").alias("n_shapes"), F.sum("n_docs").alias("support")
    )
    leaves = leaves.filter(
        (col("n_shapes") > 1) & (col("support") >= tree.min_docs)
    ).select("leaf")
    location = struct(struct("id", "content").alias("doc"), "line_no").alias("at")
    candidates = Lookup.stored(leaves, ["leaf"]).attach(
        shapes, "semi", spread_by="shape"
    )
    candidates = _with_line_text(
        docs, candidates.select("leaf", "shape", "n_docs", location)
    )
    candidates = stored(
        candidates.withColumn("tokens", _tokenize_and_mask(col("line"))).drop("line")
    ).rows

    fields = candidates.select(
        "leaf", "shape", "n_docs", posexplode("tokens").alias("place", "token")
    )
    fields = fields.select(
        "shape", "n_docs", "place", xxhash64("leaf", "place", "token").alias("field")
    )
    fields = fields.filter(col("place") >= tree.depth)
    supports = (
        fields.groupBy("field")
        .agg(F.sum("n_docs").alias("support"))
        .filter(col("support") >= tree.min_docs)
    )
    frequent = (
        Lookup.stored(supports, ["field"])
        .attach(fields, "inner", spread_by="shape")
        .groupBy("shape")
    )
    ranked = frequent.agg(
        sort_array(collect_list(struct("support", "place")), asc=False).alias("ranked")
    )

    tokens = col("tokens")
    n_suffix_tokens = F.size("tokens") - tree.depth
    cluster_size = get(
        "ranked", ceil(tree.similarity * n_suffix_tokens).cast("int") - 1
    )["support"]
    constants = let(
        cluster_size,
        lambda size: F.filter("ranked", lambda token: token["support"] >= size)[
            "place"
        ],
    )
    similar = candidates.join(ranked, "shape").withColumn("constant", constants)
    similar = similar.filter(F.size("constant").between(1, n_suffix_tokens - 1))
    variables = array_except(sequence(lit(tree.depth), F.size(tokens) - 1), "constant")
    template = let(
        variables,
        lambda pos: array_join(
            _replace_at_positions(tokens, pos, array(lit(WILDCARD))), " "
        ),
    )
    templates = similar.select("shape", template.alias("template"))
    return templates.withColumn("template_id", xxhash64(F.split("template", " ")))


def _with_line_text(docs: DataFrame, line_refs: DataFrame) -> DataFrame:
    """Replace the `at` column (document and line number) with the referenced `line`, splitting each document once."""
    other_columns = [name for name in line_refs.columns if name != "at"]
    refs = collect_list(struct("at.line_no", *other_columns)).alias("asks")
    refs_by_doc = line_refs.groupBy(col("at.doc").alias("doc")).agg(refs)
    texts = docs.select(doc_key(), "text").join(refs_by_doc, "doc")

    def resolve_refs(lines: Column) -> Column:
        return transform(
            "asks", lambda ref: ref.withField("line", lines[ref["line_no"]])
        )

    return (
        texts.select(inline(let(F.split("text", "\n"), resolve_refs)))
        .drop("line_no")
        .distinct()
    )


def _filter_recurring_lines(parsed: DataFrame, tree: TemplateTree) -> DataFrame:
    """Keep the lines whose template recurs, adding the template's `n_docs` and `first_doc`."""
    any_long = bool_or("long").alias("long")
    per_doc = parsed.groupBy("template_id", "doc").agg(any_long)
    stats = per_doc.groupBy("template_id").agg(
        count("*").alias("n_docs"), F.min("doc").alias("first_doc"), any_long
    )
    recurring = Lookup.stored(
        stats.filter(_is_recurring(tree)).drop("long"), ["template_id"]
    )
    return recurring.attach(parsed.drop("long"), "inner", spread_by="doc")


def _is_recurring(tree: TemplateTree) -> Column:
    return (col("n_docs") >= tree.min_docs) | col("long") & (
        col("n_docs") >= tree.min_long_docs
    )


def _replace_at_positions(
    items: Column, positions: Column, replacement: Column
) -> Column:
    """Replace the item at each of the ascending `positions` with the array `replacement`, in linear time."""

    def build_segment(end: Column, index: Column) -> Column:
        start = coalesce(get(positions, index - 1) + 1, lit(0))
        segment = F.slice(items, start + 1, end - start)
        return when(index == 0, segment).otherwise(concat(replacement, segment))

    return flatten(transform(array_append(positions, F.size(items)), build_segment))


def _remove_lines(lines: Column, positions: Column) -> Column:
    return array_join(
        _replace_at_positions(lines, positions, array().cast("array<string>")), "\n"
    )
