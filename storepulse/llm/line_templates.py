"""Removal of lines that recur across documents, found with a tree of line templates.

A line goes down a tree of fixed depth: by its number of tokens, then by its
leading tokens. Further trees use its trailing tokens and two runs of tokens in
between, so lines that vary at their start are found, and families of lines that
begin or end alike still get templates of their own. In each leaf, the token most often seen at a place becomes part of
the leaf's template, and lines that agree with it at most places belong to it, so
names, numbers and small edits don't hide a recurring line. What follows a token's
first digit counts as variable.

Copies of whole documents repeat their lines too, but that is no reason to empty
them. Documents that share most of their text form a group, and a
template is dropped only if it occurs in enough such groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.llm.columns import free_name, likely_among
from storepulse.llm.components import connected_components
from storepulse.llm.scratch import stored

#: Adjacent tokens that choose a leaf.
DEPTH = 3
#: Shorter lines must recur more often than their words let expect.
MIN_TOKENS = 5
#: Standard deviations by which they must exceed that number.
BEYOND_CHANCE = 5
#: Share of places at which a line must agree with its template.
AGREEMENT = 0.7
#: Lines of fewer tokens may deviate at one place, from 7 tokens on at two.
LONG_LINE = 16
#: Different lines in a leaf from which on they are counted in several tasks.
LARGE_LEAF = 20_000
#: Documents are copies of each other if they share this part of all their different pairs of adjacent words.
COPY_SIMILARITY = 0.7
#: Hashes by which that part is estimated before whole sets are fetched. Documents are compared
#: from half the similarity on, which a pair of copies misses once in ten million times.
SKETCH_SIZE = 48


def pairs_in(line: Column | str) -> Column:
    """Hashes of the adjacent words of a line of hashed tokens."""
    return F.zip_with(line, F.slice(line, F.lit(2), F.size(line)), lambda a, b: F.hash(a, b))


def lines_and_sketches(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The lines of all texts, and a sketch of each text's set of adjacent words; both are read from one stored table.

    Lines with text have doc_id, place (from 0), size, line (a hash), tokens
    (hashes) and, if they are short, their text; tokens are cut at their first
    digit, where a variable begins. Sketches have doc_id, size (of the whole set) and
    part (its smallest hashes). They are made where the text is read, without a shuffle.
    """
    masked = F.regexp_replace("text", r"[0-9]\S*", "<*>")
    # Tokens are made before lines are spread over rows, so that they are made once however often they are used.
    # The outer form is needed for that too: for the other, Spark adds a filter that computes the whole array again.
    tokens = F.transform(F.split(masked, "\n"), lambda line: F.split(F.trim(line), r"\s+"))
    hashes = F.transform("tokens", lambda line: F.transform(line, lambda token: F.hash(token)))
    adjacent = F.transform("hashes", pairs_in)
    pairs = F.sort_array(F.array_distinct(F.flatten(adjacent)))
    rows = docs.select("doc_id", tokens.alias("tokens")).withColumn("hashes", hashes)
    # The set has a row of its own before the first line.
    after_set = [F.concat(F.array(F.lit(None)), c).alias(c) for c in ("hashes", "tokens")]
    rows = rows.withColumn("pairs", F.array(pairs)).select("doc_id", *after_set, "pairs").withColumn("rows", F.arrays_zip("hashes", "tokens", "pairs"))
    rows = rows.select("doc_id", F.posexplode_outer("rows").alias("row", "of")).select("doc_id", (F.col("row") - 1).alias("place"), "of.*")
    short = F.when(F.size("tokens") < MIN_TOKENS, F.array_join("tokens", " ")).alias("short")
    table = stored(rows.filter("place < 0 OR array_max(tokens) <> ''").select(
        "doc_id", "place", F.size(F.coalesce("hashes", "pairs")).alias("size"), F.xxhash64("tokens").alias("line"), F.col("hashes").alias("tokens"), short, F.slice("pairs", 1, SKETCH_SIZE).alias("part")))
    return table.filter("place >= 0").drop("part"), table.filter("place < 0").select("doc_id", "size", "part")


def lines_like_their_leaf(members: DataFrame) -> DataFrame:
    """The rows of ``members`` (leaf, docs, tokens and others) that agree with the template of their leaf, which is added."""
    at_place = members.select("leaf", "docs", F.posexplode("tokens").alias("spot", "token")).groupBy("leaf", "spot", "token").agg(F.sum("docs").alias("n"))
    usual = at_place.groupBy("leaf", "spot").agg(F.max(F.struct("n", "token"))["token"].alias("token"))
    templates = usual.groupBy("leaf").agg(F.array_sort(F.collect_list(F.struct("spot", "token")))["token"].alias("template"))
    agreeing = F.size(F.array_remove(F.zip_with("tokens", "template", lambda a, b: a.eqNullSafe(b)), False))
    size = F.size("tokens")
    least = F.when(size >= LONG_LINE, AGREEMENT * size).otherwise(size - F.when(size < 7, 1).otherwise(2))
    return members.join(templates, "leaf").filter(agreeing >= least)


def templates_of(lines: DataFrame) -> DataFrame:
    """line, docs (how many have exactly this line) and templates (those with most documents first) of every different line that recurs, exactly or varied."""
    # The first, the last and two runs of tokens between them, evenly spaced.
    starts = [F.floor((F.col("size") - DEPTH) * i / 3).cast("int") + 1 for i in range(4)]
    leaves = F.array_distinct(F.array(*(F.xxhash64("size", start, F.slice("tokens", start, F.lit(DEPTH))) for start in starts)))
    # Equal lines first: whatever follows sees each different line once, with the number of its documents.
    placed = lines.select("line", "doc_id", F.when(F.col("size") >= MIN_TOKENS, leaves).alias("leaves"))
    once = placed.groupBy("line", "doc_id").agg(F.first("leaves").alias("leaves"))
    different = stored(once.groupBy("line").agg(F.count("*").alias("docs"), F.min("doc_id").alias("doc_id"), F.first("leaves").alias("leaves")))
    placed = different.select("line", "docs", "doc_id", F.explode("leaves").alias("leaf"))
    # A window moves these rows once; counting them apart and joining the counts would move and sort them twice.
    members = stored(placed.withColumn("lines", F.count("*").over(Window.partitionBy("leaf"))).filter("lines > 1"))
    # Only lines of shared leaves need their tokens, and only from one of their documents.
    chosen, keys = members.select("line", "doc_id").distinct(), ["line", "doc_id"]
    tokens = likely_among(lines.select(*keys, "tokens"), chosen, keys).groupBy(*keys).agg(F.first("tokens").alias("tokens"))
    tokens = tokens.join(chosen, keys).select("line", "tokens")
    members = stored(members.drop("doc_id").join(tokens, "line"))
    # Lines are dealt out by leaf before their tokens are spread over rows, which then stay where they are.
    small, large = members.filter(F.col("lines") < LARGE_LEAF).repartition("leaf"), members.filter(F.col("lines") >= LARGE_LEAF)
    fitting = lines_like_their_leaf(small).union(lines_like_their_leaf(large))
    # Leaves of one family of lines mostly have equal templates, which count as one.
    fitting = stored(fitting.select("line", "docs", F.xxhash64("template").alias("template")).distinct())
    often = fitting.groupBy("template").agg(F.sum("docs").alias("n")).filter("n > 1")
    named = fitting.join(often, "template").groupBy("line").agg(F.sort_array(F.collect_set(F.struct("n", "template")), asc=False)["template"].alias("templates"))
    # A line outside every template is one of its own.
    return stored(different.join(named, "line", "left").filter("templates IS NOT NULL OR docs > 1").select("line", "docs", F.coalesce("templates", F.array("line")).alias("templates")))


def chance_of_short_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """template and chance (the number of documents expected to have it by chance) of lines under ``MIN_TOKENS``.

    Words of a phrase attract each other, so a line counts as likely as its
    rarest word. Case, punctuation and numbers don't matter; a line without words
    is always likely.
    """
    words_in = lambda text: F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{M}]+"), "")
    words = docs.select(F.explode_outer(words_in(F.col("text"))).alias("word")).filter("word IS NOT NULL")
    words = words.groupBy(F.xxhash64("word").alias("word")).agg(F.count("*").alias("n"))
    words = stored(words)
    total = words.agg(F.sum("n").alias("total"))
    short = lines.filter(F.col("size") < MIN_TOKENS)
    as_long = short.groupBy("size").agg(F.count("*").alias("as_long"))
    different = short.groupBy("line").agg(F.count("*").alias("n"), F.first("size").alias("size"), F.first("short").alias("short")).filter("n > 1")
    parts = different.select("line", "size", F.explode_outer(words_in(F.col("short"))).alias("word"))
    parts = parts.withColumn("word", F.when(F.col("word").isNotNull(), F.xxhash64("word")))
    rarest = parts.join(words, "word", "left").groupBy("line", "size").agg(F.min("n").alias("n"))
    share = F.coalesce(F.col("n") / F.col("total"), F.lit(1.0))
    return rarest.join(F.broadcast(as_long), "size").join(F.broadcast(total)).select(F.col("line").alias("template"), (F.col("as_long") * share).alias("chance"))


def shared_part(a: str, b: str) -> Column:
    """Estimated similarity of two sets from their ``SKETCH_SIZE`` smallest hashes."""
    smallest = F.slice(F.sort_array(F.array_union(a, b)), 1, SKETCH_SIZE)
    return F.size(F.array_intersect(smallest, F.array_intersect(a, b))) / F.size(smallest)


def copied_documents(lines: DataFrame, sketches: DataFrame, found: DataFrame) -> DataFrame:
    """doc_id and copy_of (equal within a group) of all documents with recurring lines.

    ``lines`` and ``sketches`` are those of ``lines_and_sketches``, ``found`` has the
    recurring lines (doc_id, size, docs, templates).
    """
    whole = lines.groupBy("doc_id").agg(F.sum("size").alias("words"), F.expr("bit_xor(xxhash64(place, line))").alias("digest"))
    again = found.groupBy("doc_id").agg(F.sum(F.col("size") * F.log("docs")).alias("again"))
    # An original shares more lines to the letter than its altered copies do.
    able = stored(whole.join(again, "doc_id").select("doc_id", "digest", (F.col("again") / F.col("words")).alias("central")))
    equal = stored(able.groupBy("digest").agg(F.min("doc_id").alias("first")))
    heads = able.join(equal.select(F.col("first").alias("doc_id")), "doc_id").select("doc_id", "central")
    # Sizes of similar documents lie in the same band or in neighbouring ones.
    band = F.floor(F.log("size") / -F.log(F.lit(COPY_SIMILARITY))).alias("band")
    placed = found.select("doc_id", F.col("templates")[0].alias("template")).distinct().join(heads, "doc_id")
    placed = stored(placed.join(sketches.select("doc_id", band), "doc_id"))
    # For each of its templates, a document is compared with the most central one of about its length.
    near = F.explode(F.array(*(F.col("band") + i for i in (-1, 0, 1)))).alias("band")
    hubs = placed.select("template", near, "central", "doc_id").groupBy("template", "band").agg(F.max(F.struct("central", "doc_id"))["doc_id"].alias("b"))
    likely = stored(placed.join(hubs, ["template", "band"]).filter("doc_id <> b").select(F.col("doc_id").alias("a"), "b").distinct())
    # Sketches tell most pairs apart; only the others' sets are made and compared whole.
    for side in "ab":
        likely = likely.join(sketches.select(F.col("doc_id").alias(side), F.col("part").alias(f"part_{side}")), side)
    likely = stored(likely.filter(shared_part("part_a", "part_b") >= COPY_SIMILARITY / 2).select("a", "b").distinct())
    compared = likely_among(lines, likely.select(F.explode(F.array("a", "b")).alias("doc_id")), ["doc_id"])
    compared = compared.select("doc_id", pairs_in("tokens").alias("pairs")).groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_list("pairs"))).alias("pairs"))
    compared = stored(compared)
    for side in "ab":
        likely = likely.join(compared.select(F.col("doc_id").alias(side), F.col("pairs").alias(f"set_{side}")), side)
    both = F.size(F.array_intersect("set_a", "set_b"))
    groups = connected_components(stored(likely.filter(both >= COPY_SIMILARITY * (F.size("set_a") + F.size("set_b") - both)).select("a", "b")))
    joined = able.join(equal, "digest").join(groups.withColumnRenamed("id", "first"), "first", "left")
    return stored(joined.select("doc_id", F.coalesce("component", "first").alias("copy_of")))


def recurring_lines(docs: DataFrame, *, min_docs: int = 3) -> DataFrame:
    """doc_id and place (line number from 0) of every line to drop from ``docs`` (doc_id, text).

    A template is dropped if it occurs in at least ``min_docs`` documents, where
    each group of copied documents counts once. Lines of a few words need more, by
    as many as have them by chance.
    """
    lines, sketches = lines_and_sketches(docs)
    found = stored(lines.join(templates_of(lines), "line").select("doc_id", "place", "size", "docs", "templates"))
    spread = found.select("doc_id", F.explode("templates").alias("template")).distinct().join(copied_documents(lines, sketches, found), "doc_id")
    spread = spread.select("template", "copy_of").distinct().groupBy("template").agg(F.count("*").alias("sources"))
    chance = F.coalesce("chance", F.lit(0.0))
    enough = F.col("sources") >= min_docs + chance + BEYOND_CHANCE * F.sqrt(chance)
    dropped = stored(spread.join(chance_of_short_lines(docs, lines), "template", "left").filter(enough).select("template"))
    return found.select("doc_id", "place", F.explode("templates").alias("template")).join(dropped, "template").select("doc_id", "place").distinct()


def without_recurring_lines(docs: DataFrame, *, count_col: str | None = None, **options) -> DataFrame:
    """``docs`` with all rows and columns, and recurring lines taken out of ``text``.

    Null and empty texts stay as they are. A text whose lines all recur becomes
    empty. ``count_col`` names a new column for the number of lines taken out.
    Rows that share a doc_id are treated alike.
    """
    places = free_name(docs, "dropped_places")
    drops = stored(recurring_lines(docs.select("doc_id", "text"), **options).groupBy("doc_id").agg(F.sort_array(F.collect_set("place")).alias(places)))
    joined = docs.join(drops, "doc_id", "left")
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains(places, i))
    text = F.when(F.col(places).isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    result = [text.alias(c) if c == "text" else F.col(c) for c in docs.columns]
    if count_col:
        result.append(F.coalesce(F.size(places), F.lit(0)).alias(count_col))
    return joined.select(*result)
