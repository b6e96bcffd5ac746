"""Benchmark questions in documents, also with other numbers, names and units.

Both sides are brought to templates: numbers, names and units after a number become
placeholders. A capitalised word is a name, also where a sentence begins, unless many sentences
begin with it. Questions are also looked for with plain words in the place of names, so a noun
that begins a sentence on one side only, or a copy in small letters, is found too. Five-word windows of the templates are joined by hash. A
question found that way counts if most of its windows stand in the document and its slots
were filled consistently: one value for each old one. Words may be added or missing between them.
Questions too short for that must stand in the document as a whole. All of it is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.session import saved

WINDOW = 5
#: Windows of documents begin at every fourth word, those of questions at every word. So a
#: shared run of WINDOW + STRIDE - 1 words always has a window in common.
STRIDE = 4
SIMILARITY = 0.8
#: Questions of fewer words are looked for as a whole.
LONG = WINDOW + STRIDE - 1
#: A question of fewer words could be part of any text. A short one with fewer plain words than this, such as "Who wrote Hamlet?", says too little without its own names and numbers.
TELLING = 3

UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams pound pounds ounce ounces ton tons tonnes "
    "ml l liter liters litre litres gallon gallons ms second seconds minute minutes hour hours day days week weeks month months year years "
    "percent dollar dollars cent cents euro euros kmh mph watt watts volt volts degree degrees"
).split()

#: Capitalised words that say nothing of a name.
OPENERS = (
    "The This That These Those There Then Than They Their It Its He She His Her We Our You Your My An And But Or So Yet If When While Where What Which Who Whose Why How "
    "In On At By For From To Of With Without After Before During Since Until As Because Although Each Every All Both Some Any Many Most Much More One Two Three "
    "Is Are Was Were Do Does Did Has Have Had Can Could Will Would Should Let Find Given Suppose Assume Calculate Determine Now Next Later Finally First Second Also However Not No Yes"
).split()

_NUMBER, _NAME, _UNIT = "0number", "0name", "0unit"


def _separated(text: Column) -> Column:
    """The text with numbers as single words: 3.5km becomes 3_5 km."""
    text = F.regexp_replace(text, r"(?<=\d)[.,](?=\d)", "_")
    return F.regexp_replace(text, r"(\d)(?=\p{L})", "$1 ")


#: Capitalised words: all but openers, and all that follow another word of their sentence.
_CAPITALISED = r"(?<![\p{L}\p{M}\p{N}_])%s\p{Lu}[\p{L}\p{M}]*\p{Ll}[\p{L}\p{M}]*"
_NAMES = _CAPITALISED % rf"(?!(?:{'|'.join(OPENERS)})(?![\p{{L}}\p{{M}}]))"
_INNER_NAMES = _CAPITALISED % r"(?<=[\p{L}\p{M}\p{N}],? )"


def _template(text: Column, names: str | None = _NAMES) -> Column:
    """Placeholders in a separated text, one for each word that they replace. `names` is the pattern of names."""
    text = F.regexp_replace(text, r"\b\d[\d_]*", _NUMBER)
    text = F.regexp_replace(text, names, _NAME) if names else text
    return F.regexp_replace(F.lower(text), rf"(?<={_NUMBER} )(?:{'|'.join(UNITS)})\b", _UNIT)


def _words(text: Column) -> Column:
    return F.filter(F.split(text, r"[^\p{L}\p{M}\p{N}_]+"), lambda word: word != "")


def _once(value: Column, then) -> Column:
    """Apply `then` to a value that is computed once, though `then` may use it in a loop."""
    return F.transform(F.array(value), then)[0]


def _windows(words: Column, step: int, width: int = WINDOW) -> Column:
    """Hashes of the windows that begin at every step-th word. Fewer words than a window have none."""

    def of(known: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(known) - (width - 1), F.lit(step))
        return F.when(F.size(known) >= width, F.transform(starts, lambda i: F.xxhash64(F.slice(known, i, width)))).otherwise(F.array().cast("array<bigint>"))

    return _once(words, of)


def _filled(template: Column, old: Column, new) -> Column:
    """The slots of a question: their kind, the question's value and that of the document, `new(i)` for the i-th word."""
    words = F.transform(template, lambda word, i: F.struct(word.alias("kind"), F.lower(F.get(old, i)).alias("old"), F.lower(new(i)).alias("new")))
    return F.filter(words, lambda slot: slot["kind"].isin(_NUMBER, _NAME, _UNIT))


def _short(source: DataFrame, questions: DataFrame) -> DataFrame | None:
    """Where questions of TELLING to LONG - 1 words stand whole in the source: `id`, `item`, `found` and the `slots` there. None if there is no such question."""
    readings = [_words(_template(F.col("text"), names)) for names in (_NAMES, _INNER_NAMES, None)]
    # A plain word that begins a sentence in the document looks like a name there.
    readings.append(F.concat(F.array(F.lit(_NAME)), F.slice(readings[-1], 2, LONG)))
    own = F.array_distinct(F.array(*(F.xxhash64(words) for words in readings)))
    items = questions.select("item", _words("text").alias("old"), readings[0].alias("template"), own.alias("own"))
    items = saved(items.withColumn("width", F.size("template")).where(F.col("width").between(TELLING, LONG - 1)), "questions")
    widths = sorted(row.width for row in items.select("width").distinct().collect())
    if not widths:
        return None
    words = _words(_template(_separated(F.col("text"))))
    runs = _once(words, lambda known: F.flatten(F.array(*(_windows(known, 1, width) for width in widths))))
    windows = source.select("id", F.explode(runs).alias("window"))
    pairs = saved(windows.join(items.select("item", F.explode("own").alias("window")), "window").select("id", "item").distinct(), "candidates")

    separated = source.join(pairs, "id").select("id", "item", _separated(F.col("text")).alias("text"))
    both = separated.select("id", "item", F.struct(_words("text").alias("words"), _words(_template(F.col("text"))).alias("template")).alias("doc")).join(items, "item")
    places = _once(
        F.struct("doc", "own", "width"),
        lambda x: F.transform(
            F.filter(F.sequence(F.lit(1), F.size(x["doc"]["template"])), lambda at: F.array_contains(x["own"], F.xxhash64(F.slice(x["doc"]["template"], at, x["width"])))),
            lambda at: F.slice(x["doc"]["words"], at, x["width"]),
        ),
    )
    placed = both.select("id", "item", "old", "template", F.explode(places).alias("new"))
    placed = placed.where(F.forall(F.zip_with("template", "new", lambda word, new: word.isin(_NUMBER, _NAME, _UNIT) | (word == F.lower(new))), lambda fits: fits))
    slots = placed.select("id", "item", F.lit(1.0).alias("found"), "template", _filled(F.col("template"), F.col("old"), lambda i: F.get("new", i)).alias("slots"))
    telling = F.size("template") - F.size("slots") >= TELLING
    return slots.where(telling | F.forall("slots", lambda slot: slot["old"] == slot["new"])).drop("template")


def contaminated(
    documents: DataFrame, questions: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", question: str = "text", similarity: float = SIMILARITY
) -> DataFrame:
    """A row for each document and each question that stands in it.

    `found` is the share of the question's windows in the document, `slots` the number of
    its numbers, names and units, and `changed` how many of them have another value there.
    Questions of under eight words (LONG) are found where they stand whole, and with other
    values only if three of their words (TELLING) are neither numbers, names nor units. Those of
    under three words are never found. Null texts find nothing. Repeated rows count once.
    """
    asked = questions.select(F.col(item).alias("item"), _separated(F.col(question)).alias("text")).where("text is not null and item is not null").distinct()
    readings = F.array(*(_windows(_words(_template(F.col("text"), names)), 1) for names in (_NAMES, _INNER_NAMES, None)))
    items = asked.select("item", _words("text").alias("old"), _words(_template(F.col("text"))).alias("template"), readings.alias("readings"))
    # The hashes that each window of the question may have in a document.
    own = F.transform(F.col("readings")[0], lambda _, i: F.array_distinct(F.transform("readings", lambda reading: F.get(reading, i))))
    items = saved(items.where(F.size("template") >= LONG).select("item", "old", "template", own.alias("own")), "questions")
    wanted = saved(items.select("item", F.explode(F.flatten("own")).alias("window")).distinct(), "windows")

    source = documents.select(F.col(key).alias("id"), F.col(text).alias("text"))
    windows = source.select("id", F.explode(_windows(_words(_template(_separated(F.col("text")))), STRIDE)).alias("window"))
    # Spark broadcasts the questions' windows if their files are small, and else sorts both sides.
    pairs = saved(windows.join(wanted, "window").groupBy("id", "item").agg(F.count("*").alias("hits")), "candidates")

    separated = source.join(pairs, "id").select("id", "item", _separated(F.col("text")).alias("text"))
    full = separated.select("id", "item", F.struct(_words("text").alias("words"), _windows(_words(_template(F.col("text"))), 1).alias("windows")).alias("doc"))
    both = full.join(items, "item")
    # The document's windows that the question has too, with their places.
    places = _once(
        F.struct(F.flatten("own").alias("own"), "doc.windows"),
        lambda x: F.filter(F.transform(x["windows"], lambda w, at: F.struct(w.alias("window"), at.alias("at"))), lambda place: F.array_contains(x["own"], place["window"])),
    )
    placed = both.select("id", "item", "old", "template", "own", "doc.words", places.alias("places"))
    # For each window of the question, where it stands in the document, less where it stands in the question.
    shifts = F.transform("own", lambda ways, i: F.transform(F.filter("places", lambda place: F.array_contains(ways, place["window"])), lambda place: place["at"] - i))
    placed = saved(placed.select("id", "item", "old", "template", "words", shifts.alias("shifts")), "placed")
    size = F.size("shifts")
    placed = placed.where(F.size(F.filter("shifts", lambda own: F.size(own) > 0)) >= F.lit(similarity) * size)

    # A copy with few enough edits has a run of so many windows at one shift. Each such shift may be a copy's.
    run = F.lit(similarity) * size / (F.lit((1 - similarity) / (WINDOW - 1)) * size + 1)
    counts = placed.select("id", "item", F.explode(F.flatten("shifts")).alias("anchor"), run.alias("run")).groupBy("id", "item", "anchor").agg(F.count("*").alias("n"), F.first("run").alias("run"))
    most = counts.groupBy("id", "item").agg(F.max("n").alias("most"))
    anchors = counts.join(most, ["id", "item"]).where("n >= least(run, most)").select("id", "item", "anchor")
    # Windows count within a question's length of the copy, or else in the whole document.
    tried = placed.join(anchors, ["id", "item"]).withColumn("reach", F.explode(F.array(F.size("old"), F.lit(2**31 - 1))))
    far = lambda shift: F.abs(shift - F.col("anchor"))
    nearest = F.transform("shifts", lambda own: F.array_min(F.transform(F.filter(own, lambda s: far(s) <= F.col("reach")), lambda s: F.struct(far(s).alias("far"), s.alias("shift")))))
    tried = tried.select("id", "item", "old", "template", "words", nearest.alias("nearest"))
    tried = tried.withColumn("found", F.size(F.filter("nearest", lambda x: x.isNotNull())) / F.size("nearest")).where(F.col("found") >= similarity)
    # A slot is read by the nearest of the windows that cover it. One without such a window tells nothing.
    covering = lambda i: F.slice("nearest", F.greatest(i - (WINDOW - 2), F.lit(1)), F.least(i + 1, F.lit(WINDOW)))
    slots = _filled(F.col("template"), F.col("old"), lambda i: F.get("words", i + F.array_min(covering(i))["shift"]))
    filled = tried.select("id", "item", "found", slots.alias("slots"))
    short = _short(source, asked)
    filled = (filled if short is None else filled.unionByName(short)).withColumn("read", F.filter("slots", lambda slot: slot["new"].isNotNull()))
    values = lambda part: F.size(F.array_distinct(F.transform("read", part)))
    consistent = values(lambda s: F.struct(s["old"], s["new"])) == values(lambda s: s["old"])
    result = filled.where(consistent).select("id", "item", "found", F.size("slots").alias("slots"), F.size(F.filter("read", lambda s: s["old"] != s["new"])).alias("changed"))
    return result.groupBy("id", "item").agg(F.max("found").alias("found"), F.max("slots").alias("slots"), F.min("changed").alias("changed")).withColumnsRenamed({"id": key, "item": item})


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark questions that stand in documents."""
    return contaminated(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
