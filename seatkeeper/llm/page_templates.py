"""Extract the main text of web pages by inferring each host's template (Arasu and Garcia-Molina, 2003).

A token is an element or a text block, identified by its path in the page. Tokens with the same occurrence count on
each page of a host form an equivalence class. Classes that are large, frequent and include a container are
attributed to the site's template, and nest like their source elements. All other page content fills the slots
between them. The main text is the slot with the most prose across the host, together with the other prose slots
of its class.
"""

import json
from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract,
    shiftrightunsigned,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from seatkeeper.llm.arrays import mix64
from seatkeeper.llm.columns import valid_utf8_text
from seatkeeper.llm.markup import CONTAINER_TAGS, TextBlock, parse_page
from seatkeeper.llm.page_layout import PageLayout
from seatkeeper.llm.tasks import map_slices
from seatkeeper.operators.lookup import Lookup
from seatkeeper.operators.scratch import stored

_TOKEN_SCHEMA = "host long, token long, parent long, container boolean, trace long, place long, prose long"
# Templates with more tokens than this are too large to join in full to every page of their host.
_WHOLE_TEMPLATE_TOKENS = 2000


@dataclass(frozen=True)
class TemplateClassThresholds:
    """A template class needs at least `min_size` tokens on at least `min_pages` pages, regardless of host size."""

    min_size: int = 2
    min_pages: int = 5


def extract_main_text(
    pages: DataFrame, thresholds: TemplateClassThresholds = TemplateClassThresholds()
) -> DataFrame:
    """Extract the main text from each row's `html`, returning `page_id`, `url`, `text` and `n_chars`.

    `n_template_classes` is the number of the host's template classes that the page matched. If none match, as for
    a host with few pages or a null url, slots are scored from the page alone. Menus, forms, ads, comments and
    similar boilerplate are also detected by their markup, since their text varies. Blocks are joined by one space.

    A null or empty page yields empty text. Duplicate rows each get a result, ties between slots go to the first,
    and other columns are ignored.
    """
    n_tokens = aggregate("classes.size", lit(0), lambda acc, size: acc + size)
    templates = infer_templates(pages, thresholds).withColumn(
        "large", n_tokens > _WHOLE_TEMPLATE_TOKENS
    )
    templates = stored(templates, n_large=count_if("large"))
    small_templates = templates.rows.filter(~col("large")).select(
        "host", to_json("classes").alias("template")
    )
    host_pages = pages.select(
        "page_id",
        "url",
        _host_hash().alias("host"),
        valid_utf8_text("html").alias("html"),
    )
    joined = Lookup.stored(small_templates, ["host"]).attach(
        host_pages, spread_by="page_id"
    )
    if templates.totals["n_large"]:
        class_lookup = _match_template_classes(
            host_pages, templates.rows.filter("large")
        )
        joined = class_lookup.attach(
            joined.withColumn("page", xxhash64("html")), spread_by="page_id"
        )
        joined = joined.withColumn("template", coalesce("template", "touched")).drop(
            "touched"
        )
    schema = f"{pages.select('page_id', 'url').schema.toDDL()}, text string, n_template_classes int"
    extracted = map_slices(joined, _extract_text_batch, schema)
    n_chars = length("text").cast("bigint").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "n_template_classes")


def infer_templates(
    pages: DataFrame, thresholds: TemplateClassThresholds = TemplateClassThresholds()
) -> DataFrame:
    """Return one row per `host` (hostname hash) that has a template, with its `classes`, most frequent first.

    Occurrence vectors have one entry per page, so they are never materialized. Instead, `trace` is a fingerprint
    that sums a hash of each (page, count) pair, allowing map-side aggregation for hosts of any size. Pages are
    identified by content rather than position, so task retries are deterministic. Class size is bounded by page size.
    """
    host_pages = pages.select(
        _host_hash().alias("host"), valid_utf8_text("html").alias("html")
    ).filter(col("host").isNotNull())
    hashed_pages = host_pages.withColumn("page", xxhash64("html"))
    tokens = map_slices(
        hashed_pages, _extract_token_occurrences, _TOKEN_SCHEMA
    ).groupBy("host", "token", "parent", "container")
    tokens = tokens.agg(
        _sum_of_hashes("trace").alias("trace"),
        F.count("*").alias("support"),
        F.sum("place").alias("place"),
        F.sum("prose").alias("prose"),
    )
    member = struct(
        "place", "token", "parent", (col("prose") / col("support")).alias("prose")
    )
    classes = tokens.filter(col("support") >= thresholds.min_pages).groupBy(
        "host", "trace", "support"
    )
    classes = classes.agg(
        sort_array(collect_list(member)).alias("members"),
        bool_or("container").alias("rooted"),
    )
    classes = classes.filter(col("rooted") & (F.size("members") >= thresholds.min_size))

    ranked = sort_array(
        collect_list(struct("support", F.size("members").alias("size"), "members")),
        asc=False,
    )
    return classes.groupBy("host").agg(ranked.alias("classes"))


def _match_template_classes(pages: DataFrame, templates: DataFrame) -> Lookup:
    """Build a lookup from `host` and `page` (HTML hash) to the template classes that share a token with the page."""
    classes = stored(
        templates.select(
            "host", posexplode("classes").alias("number", "entry")
        ).repartition("number")
    )
    members = classes.rows.select(
        "host", "number", explode("entry.members.token").alias("token")
    )
    pages = Lookup.stored(templates.select("host"), ["host"]).attach(
        pages, "semi", spread_by="page_id"
    )
    hashed_pages = pages.select("host", xxhash64("html").alias("page"), "html")
    tokens = map_slices(
        hashed_pages, _distinct_tokens, "host long, page long, tokens array<long>"
    )
    tokens = stored(
        tokens.select("host", "page", explode("tokens").alias("token"))
    ).rows
    page_classes = (
        Lookup.stored(members, ["host", "token"])
        .attach(tokens, "inner", spread_by="page")
        .drop("token")
        .distinct()
    )
    entries = Lookup(classes.rows, ["host", "number"], classes.n_bytes).attach(
        page_classes, "inner", spread_by="page"
    )
    classes_json = to_json(sort_array(collect_list("entry"), asc=False)).alias(
        "touched"
    )
    return Lookup.stored(
        entries.groupBy("host", "page").agg(classes_json), ["host", "page"]
    )


def _distinct_tokens(pages: pa.RecordBatch) -> dict:
    tokens = [
        list({part.path for part in parse_page(html).parts})
        for html in pages["html"].to_pylist()
    ]
    return {
        "host": pages["host"],
        "page": pages["page"],
        "tokens": pa.array(tokens, pa.list_(pa.int64())),
    }


def _sum_of_hashes(hash_col: str) -> Column:
    """Sum hashes in three bit ranges to avoid overflow. XOR is unsuitable because duplicate pages would cancel out."""
    return struct(
        *(
            F.sum(shiftrightunsigned(hash_col, shift) % (1 << 22)).alias(
                f"from_{shift}"
            )
            for shift in (0, 22, 44)
        )
    )


def _host_hash() -> Column:
    hostname = regexp_extract(
        "url", r"^\s*(?:(?:[a-zA-Z][\w+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]+)", 1
    )
    return when(hostname != "", xxhash64(lower(hostname)))


def _extract_token_occurrences(pages: pa.RecordBatch) -> dict:
    """Emit one row per page and distinct token. `prose` is a container's total, or a block's negated contribution."""
    rows, n_tokens = [], []
    for html in pages["html"].to_pylist():
        layout = PageLayout(parse_page(html))
        tokens = [part.path for part in layout.page.parts]
        counts = Counter(tokens)
        prose = layout.prose(layout.content)
        n_tokens.append(len(counts))
        for position, (token, part) in enumerate(zip(tokens, layout.page.parts)):
            if count := counts.pop(token, 0):
                if type(part) is TextBlock:
                    block_prose = (
                        count
                        * part.prose_chars
                        * (part.element not in layout.furniture)
                    )
                    rows += (
                        token,
                        layout.slot[part.element].path,
                        False,
                        count,
                        position,
                        -block_prose,
                    )
                else:
                    parent = layout.slot[part.parent or part].path
                    rows += (
                        token,
                        parent,
                        part.tag in CONTAINER_TAGS,
                        count,
                        position,
                        prose.get(part, 0),
                    )
    token, parent, container, count, position, prose = (
        np.array(rows, np.int64).reshape(-1, 6).T.copy()
    )
    host, page = (
        np.repeat(pages[name].to_numpy(), n_tokens) for name in ("host", "page")
    )
    fingerprint = mix64(mix64(page.view(np.uint64)) + count.view(np.uint64)).view(
        np.int64
    )
    return dict(
        host=host,
        token=token,
        parent=parent,
        container=container > 0,
        trace=fingerprint,
        place=position,
        prose=prose,
    )


class Template:
    """A host's equivalence classes, each with its expected token order and its parent class."""

    def __init__(self, classes: list[dict]):
        members = [entry["members"] for entry in classes]
        self._orders = [[member["token"] for member in group] for group in members]
        self._class_of = {
            token: class_id
            for class_id, order in enumerate(self._orders)
            for token in order
        }
        self._outer = [
            self._class_of.get(group[0]["parent"], class_id)
            for class_id, group in enumerate(members)
        ]

        # Average prose per page in each slot, excluding the template's own text.
        self.usual_prose = {
            member["token"]: member["prose"] for group in members for member in group
        }
        for class_id, group in enumerate(members):
            for member in group:
                if member["prose"] < 0 and member["parent"] in self._class_of:
                    support_ratio = (
                        classes[class_id]["support"]
                        / classes[self._class_of[member["parent"]]]["support"]
                    )
                    self.usual_prose[member["parent"]] += (
                        support_ratio * member["prose"]
                    )

    def match(self, tokens: list[int]) -> list[list[int]]:
        """Return the token positions of each valid class: ordered, nested in a valid class, and crossing no other."""
        positions_by_class = defaultdict(list)
        for position, token in enumerate(tokens):
            if token in self._class_of:
                positions_by_class[self._class_of[token]].append(position)
        valid: dict[int, list[int]] = {}
        for class_id, positions in sorted(positions_by_class.items()):
            is_ordered = (
                list(dict.fromkeys(tokens[position] for position in positions))
                == self._orders[class_id]
            )
            has_valid_nesting = (
                self._outer[class_id] >= class_id or self._outer[class_id] in valid
            )
            if (
                is_ordered
                and has_valid_nesting
                and not any(_spans_cross(positions, other) for other in valid.values())
            ):
                valid[class_id] = positions
        return list(valid.values())


def _spans_cross(a: list[int], b: list[int]) -> bool:
    return a[0] < b[0] < a[-1] < b[-1] or b[0] < a[0] < b[-1] < a[-1]


@lru_cache(maxsize=256)
def _parse_template(classes: str | None) -> Template:
    return Template(json.loads(classes or "[]"))


def _extract_text_batch(pages: pa.RecordBatch) -> dict:
    texts, n_classes = [], []
    for html, classes in zip(pages["html"].to_pylist(), pages["template"].to_pylist()):
        layout, template = PageLayout(parse_page(html)), _parse_template(classes)
        tokens = [part.path for part in layout.page.parts]
        matched, avg_prose = template.match(tokens), template.usual_prose
        slots = (layout.slot[block.element].path for block in layout.content)
        if all(slot in avg_prose for slot in slots) and all(
            avg_prose.get(token, 0) < 1 for token in tokens
        ):
            # No slot varies, so pages with this layout are duplicates of one article rather than a template.
            matched, avg_prose = [], {}
        template_part_ids = {
            id(layout.page.parts[position])
            for positions in matched
            for position in positions
        }
        content_blocks = [
            block for block in layout.content if id(block) not in template_part_ids
        ]
        texts.append(
            " ".join(
                block.text
                for block in layout.main_blocks(content_blocks, avg_prose, matched)
            )
        )
        n_classes.append(len(matched))
    extracted = {
        "text": pa.array(texts, pa.string()),
        "n_template_classes": pa.array(n_classes, pa.int32()),
    }
    return {"page_id": pages["page_id"], "url": pages["url"], **extracted}
