"""Valence-aware sentiment scoring (the published rule set of Hutto and Gilbert,
ICWSM 2014) as a Spark job over any (token, valence) lexicon.

Texts are scored once per distinct value.  Each text becomes a row per
word (``posexplode``); neighbours come from a window over the text's own
words, lexicon and booster values from equi-joins, and the rules below are
column expressions, so no Python runs per row:

* a lexicon word scores its valence; an ALL-CAPS word in a text that also
  has lower-case words adds +/-0.733;
* up to three preceding words that are not lexicon words can boost or damp
  it (+/-0.293, times 1, 0.95, 0.9 by distance, with the same capitals
  rule), and a negation among them multiplies by -0.74 ("never so/this"
  by 1.25 instead);
* "least" before a word (not "at least", "very least") negates it;
* words before the first "but" count half, words after it 1.5 times;
* each "!" (up to four) adds 0.292 in the direction of the sum; repeated
  "?" add 0.18 each (up to three) or 0.96;
* compound = s / sqrt(s^2 + 15), rounded to 4 places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saffron.operators.sentiment import compound

# Rule constants of the method.
BOOST = 0.293
CAPS_BOOST = 0.733
NEGATION_SCALAR = -0.74
BUT_BEFORE = 0.5
BUT_AFTER = 1.5
EXCLAIM = 0.292
QUESTION = 0.18
QUESTION_MAX = 0.96
DISTANCE_DAMPING = [1.0, 0.95, 0.9]

# Negation words of the method.
NEGATE = [
    "aint", "arent", "cannot", "cant", "couldnt", "darent", "didnt", "doesnt",
    "ain't", "aren't", "can't", "couldn't", "daren't", "didn't", "doesn't",
    "dont", "hadnt", "hasnt", "havent", "isnt", "mightnt", "mustnt", "neither",
    "don't", "hadn't", "hasn't", "haven't", "isn't", "mightn't", "mustn't",
    "neednt", "needn't", "never", "none", "nope", "nor", "not", "nothing", "nowhere",
    "oughtnt", "shant", "shouldnt", "uhuh", "wasnt", "werent",
    "oughtn't", "shan't", "shouldn't", "uh-uh", "wasn't", "weren't",
    "without", "wont", "wouldnt", "won't", "wouldn't", "rarely", "seldom", "despite",
]

# Degree words that raise the intensity of the next sentiment word.
BOOSTERS_UP = [
    "absolutely", "amazingly", "awfully", "completely", "considerable", "considerably", "decidedly", "deeply",
    "effing", "enormous", "enormously", "entirely", "especially", "exceptional", "exceptionally", "extreme",
    "extremely", "fabulously", "flipping", "flippin", "frackin", "fracking", "fricking", "frickin", "frigging",
    "friggin", "fully", "fuckin", "fucking", "fuggin", "fugging", "greatly", "hella", "highly", "hugely",
    "incredible", "incredibly", "intensely", "major", "majorly", "more", "most", "particularly", "purely",
    "quite", "really", "remarkably", "so", "substantially", "thoroughly", "total", "totally", "tremendous",
    "tremendously", "uber", "unbelievably", "unusually", "utter", "utterly", "very",
]
# Degree words that lower it.
BOOSTERS_DOWN = [
    "almost", "barely", "hardly", "just enough", "kind of", "kinda", "kindof", "kind-of", "less", "little",
    "marginal", "marginally", "occasional", "occasionally", "partly", "scarce", "scarcely", "slight",
    "slightly", "somewhat", "sort of", "sorta", "sortof", "sort-of",
]

_PUNCT = r"""^[!"#$%&()*+,\-./:;<=>?@\[\\\]^_`{|}~]+|[!"#$%&()*+,\-./:;<=>?@\[\\\]^_`{|}~]+$"""


def _words(text: Column) -> Column:
    """Whitespace words, outer punctuation stripped when >2 letters remain, 1-letter words dropped."""
    raw = F.split(F.trim(text), r"\s+")

    def strip(w: Column) -> Column:
        s = F.regexp_replace(w, _PUNCT, "")
        return F.when(F.length(s) > 2, s).otherwise(w)

    return F.filter(F.transform(raw, strip), lambda w: F.length(w) > 1)


def _is_upper(w: Column) -> Column:
    return (w == F.upper(w)) & (w != F.lower(w))


def negated(c: Column) -> Column:
    """True for a negation word (or any word with "n't")."""
    return c.isNotNull() & (c.isin(NEGATE) | c.contains("n't"))


def score_valence(texts: DataFrame, text_col: str, lexicon: DataFrame) -> DataFrame:
    """Compound score of each distinct text, in [-1, 1], rounded to 4 places."""
    spark = texts.sparkSession
    distinct = texts.select(text_col).where(F.col(text_col).isNotNull()).distinct()
    with_words = distinct.select(text_col, _words(F.col(text_col)).alias("_ws"))
    caps_diff = F.exists("_ws", _is_upper) & F.exists("_ws", lambda w: ~_is_upper(w))
    words = with_words.select(
        text_col, caps_diff.alias("caps_diff"),
        F.posexplode("_ws").alias("pos", "word"),
    ).withColumn("lw", F.lower("word"))

    lex = lexicon.select(F.lower("token").alias("lw"), F.col("valence").cast("double").alias("valence"))
    boosters = spark.createDataFrame(
        [(w, BOOST) for w in BOOSTERS_UP] + [(w, -BOOST) for w in BOOSTERS_DOWN], "lw string, boost double"
    )
    tagged = words.join(lex, "lw", "left").join(F.broadcast(boosters), "lw", "left")

    w = Window.partitionBy(text_col).orderBy("pos")
    prev = {k: {c: F.lag(c, k).over(w) for c in ("lw", "word", "valence", "boost")} for k in (1, 2, 3)}
    first_but = F.min(F.when(F.col("lw") == "but", F.col("pos"))).over(Window.partitionBy(text_col))
    cols = {f"p{k}_{c}": e for k, d in prev.items() for c, e in d.items()}
    cols["but_pos"] = first_but
    cols["is_but"] = F.col("lw") == "but"
    staged = tagged.withColumns(cols)


    # each rule step is its own column, so later steps refer to it by name
    steps = staged
    v = F.col("valence")
    caps = F.col("caps_diff") & _is_upper(F.col("word"))
    steps = steps.withColumn("_v", F.when(caps, v + F.when(v > 0, CAPS_BOOST).otherwise(-CAPS_BOOST)).otherwise(v))
    # a booster word itself scores nothing
    steps = steps.withColumn("_v", F.when(F.col("boost").isNotNull(), F.lit(None).cast("double")).otherwise(F.col("_v")))
    for k in (1, 2, 3):
        v = F.col("_v")
        lw_k, word_k = F.col(f"p{k}_lw"), F.col(f"p{k}_word")
        usable = lw_k.isNotNull() & F.col(f"p{k}_valence").isNull()
        b = F.col(f"p{k}_boost")
        scalar = F.when(v < 0, -b).otherwise(b)
        scalar = F.when(F.col("caps_diff") & _is_upper(word_k),
                        scalar + F.when(v > 0, CAPS_BOOST).otherwise(-CAPS_BOOST)).otherwise(scalar)
        steps = steps.withColumn(
            "_v", F.when(usable & b.isNotNull() & (v != 0), v + scalar * DISTANCE_DAMPING[k - 1]).otherwise(v)
        )
        v = F.col("_v")
        if k == 1:
            steps = steps.withColumn("_v", F.when(usable & negated(lw_k), v * NEGATION_SCALAR).otherwise(v))
            continue
        if k == 2:
            never_so = (F.col("p2_lw") == "never") & F.col("p1_lw").isin("so", "this")
            without_doubt = (F.col("p2_lw") == "without") & (F.col("p1_lw") == "doubt")
        else:
            never_so = (F.col("p3_lw") == "never") & (F.col("p2_lw").isin("so", "this") | F.col("p1_lw").isin("so", "this"))
            without_doubt = (F.col("p3_lw") == "without") & ((F.col("p2_lw") == "doubt") | (F.col("p1_lw") == "doubt"))
        steps = steps.withColumn(
            "_v",
            F.when(usable & F.coalesce(never_so, F.lit(False)), v * 1.25)
            .when(usable & F.coalesce(without_doubt, F.lit(False)), v)
            .when(usable & negated(lw_k), v * NEGATION_SCALAR)
            .otherwise(v),
        )
    v = F.col("_v")
    least = (F.col("p1_lw") == "least") & F.col("p1_valence").isNull() & \
        ~F.coalesce(F.col("p2_lw").isin("at", "very"), F.lit(False))
    steps = steps.withColumn("_v", F.when(F.coalesce(least, F.lit(False)), v * NEGATION_SCALAR).otherwise(v))
    v, but = F.col("_v"), F.col("but_pos")
    steps = steps.withColumn(
        "_v",
        F.when(but.isNull(), v).when(F.col("pos") < but, v * BUT_BEFORE).when(F.col("pos") > but, v * BUT_AFTER)
        .otherwise(v),
    )

    sums = steps.groupBy(text_col).agg(F.sum("_v").alias("s"))
    t = F.col(text_col)
    bangs = F.least(F.size(F.split(t, "!")) - 1, F.lit(4))
    quest = F.size(F.split(t, r"\?")) - 1
    q_amp = F.when(quest > 1, F.when(quest <= 3, quest * QUESTION).otherwise(QUESTION_MAX)).otherwise(0.0)
    punct = bangs * EXCLAIM + q_amp
    s = F.coalesce(F.col("s"), F.lit(0.0))
    total = F.when(s > 0, s + punct).when(s < 0, s - punct).otherwise(s)
    score = F.when(F.col("s").isNull() | (s == 0), F.lit(0.0)).otherwise(F.round(compound(total), 4))
    return distinct.join(sums, text_col, "left").select(text_col, score.alias("SentimentScore"))
