"""Analytics over the stored tables: sketches, text statistics, groups, models."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (CountVectorizer, HashingTF, IDF, NGram, Normalizer, RegexTokenizer,
                                SQLTransformer, StopWordsRemover)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formaflow.functions import strip_unicode, word_array
from formaflow.operators.components import connected_components
from formaflow.operators.lsh import shingles, similar_pairs
from formaflow.operators.sketches import heavy_hitters
from formaflow.runtime import materialize

# An email: non-space run with a character before '@', then a '.' and two letters.
EMAIL_IN_TEXT = r"(?U)\S@\S*\.\p{L}\p{L}"
# A phone number: ten digits, together or as five pairs split by one space,
# dot or hyphen each, not inside a longer run of digits.
PHONE_IN_TEXT = r"(?<![0-9])(?:[0-9]{10}|[0-9]{2}(?:[ .\-][0-9]{2}){4})(?![0-9])"


def approx_feedback_emails_by_client(feedbacks: DataFrame, sessions: DataFrame,
                                     lg_k: int = 14) -> DataFrame:
    """Distinct feedback emails per client, from mergeable HLL sketches.

    Each session's emails become one sketch (combined map-side), the sketch
    rows join their session's client, and clients union their sessions'
    sketches: no email list is ever shuffled per client.
    """
    per_session = (feedbacks.filter(F.col("stagiaire_email").isNotNull())
                   .groupBy("session_id")
                   .agg(F.hll_sketch_agg("stagiaire_email", lg_k).alias("_sketch")))
    per_client = (per_session.join(sessions.select(F.col("id").alias("session_id"), "client_id"),
                                   "session_id")
                  .groupBy("client_id").agg(F.hll_union_agg("_sketch").alias("_sketch")))
    return per_client.select("client_id",
                             F.hll_sketch_estimate("_sketch").cast("bigint").alias("distinct_emails"))


def approx_amount_quantiles(contracts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of amounts per client."""
    q = F.percentile_approx(F.col("montant_ht").cast("double"), [0.5, 0.9], accuracy)
    return (contracts.filter(F.col("montant_ht").isNotNull()).groupBy("client_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("contracts"), q.alias("_q"))
            .select("client_id", "contracts", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90")))


def heavy_feedback_sessions(valid: DataFrame, capacity: int = 2000,
                            min_share: float = 0.0075) -> DataFrame:
    """Sessions holding a large share of valid records, in one pass.

    With ``capacity`` counters per partition each estimate undercounts by at
    most N / (capacity + 1) (0.05% of N), so every session above 1% of N
    reaches the 0.75% cut and none below 0.5% does.
    """
    return heavy_hitters(valid, "session_id", capacity, min_share).select(
        "session_id", F.col("est").cast("bigint"))


def comment_word_counts(feedbacks: DataFrame, k: int = 100) -> DataFrame:
    """The k most frequent words of stored comments, with rows containing them."""
    def counted(words: F.Column, occurrences: int, rows: int) -> F.Column:
        return F.transform(words, lambda w: F.struct(w.alias("word"), F.lit(occurrences).alias("n"),
                                                     F.lit(rows).alias("r")))

    # Every word counts as an occurrence, each distinct word of a comment as a row: one map-side sum by word.
    split = feedbacks.filter(F.col("commentaire").isNotNull()).select(word_array("commentaire").alias("_w"))
    words = split.select(F.explode(F.concat(counted(F.col("_w"), 1, 0),
                                            counted(F.array_distinct("_w"), 0, 1))).alias("_c"))
    return (words.groupBy("_c.word").agg(F.sum("_c.n").cast("bigint").alias("occurrences"),
                                          F.sum("_c.r").cast("bigint").alias("rows"))
            .orderBy(F.desc("occurrences"), F.asc("word")).limit(k))


def comments_with_personal_data(feedbacks: DataFrame) -> DataFrame:
    text = F.col("commentaire")
    flagged = feedbacks.filter(text.isNotNull()).select(
        "id", "session_id", text.rlike(EMAIL_IN_TEXT).alias("has_email"),
        text.rlike(PHONE_IN_TEXT).alias("has_phone"))
    return flagged.filter(F.col("has_email") | F.col("has_phone"))


def near_duplicate_comments(feedbacks: DataFrame, min_words: int = 50,
                            threshold: float = 0.8) -> DataFrame:
    """Pairs of long comments whose word 3-shingle sets have Jaccard >= threshold.

    Comments with equal sets are compared once, by the smallest id among them,
    and take part in its pairs afterwards.
    """
    # Word arrays are checkpointed so that the text is split once per comment:
    # the shingle expression reads the array many times.
    words = materialize(feedbacks.filter(F.col("commentaire").isNotNull())
                        .select("id", word_array("commentaire").alias("_w"))
                        .filter(F.size("_w") >= min_words))
    docs = materialize(words.select("id", F.array_sort(shingles(F.col("_w"))).alias("_sh"))
                       .withColumn("_set", F.sha2(F.to_json("_sh"), 256)))
    least = docs.groupBy("_set").agg(F.min("id").alias("_rep"))
    members = materialize(docs.select("id", "_set").join(least, "_set").select("id", "_rep"))
    reps = docs.join(members.filter("id = _rep"), "id", "left_semi")
    same = members.filter("id = _rep").select(F.col("id").alias("id_a"), F.col("id").alias("id_b"),
                                              F.lit(1.0).alias("similarity"))
    pairs = similar_pairs(reps, "id", "_sh", threshold).unionByName(same)
    expanded = (pairs.join(members.toDF("_a", "id_a"), "id_a").join(members.toDF("_b", "id_b"), "id_b")
                .filter((F.col("id_a") != F.col("id_b")) | (F.col("_a") < F.col("_b"))))
    return expanded.select(F.least("_a", "_b").alias("id_a"), F.greatest("_a", "_b").alias("id_b"), "similarity")


def trainee_identity_groups(trainees: DataFrame) -> DataFrame:
    """Connected groups of enrolments sharing an email or a name in one session."""
    def norm(c):
        return F.lower(strip_unicode(c))
    email = norm("email")
    by_email = trainees.filter(email != "").select(
        "id", F.to_json(F.array(F.lit("email"), email)).alias("link"))
    same_name = trainees.filter(F.col("session_id").isNotNull() & F.col("prenom").isNotNull()
                                & F.col("nom").isNotNull()).select(
        "id", F.to_json(F.array(F.lit("name"), F.col("session_id").cast("string"),
                                norm("prenom"), norm("nom"))).alias("link"))
    alone = trainees.select("id", F.lit(None).cast("string").alias("link"))
    groups = connected_components(by_email.unionByName(same_name).unionByName(alone), "id", "link")
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).cast("bigint").alias("group_size"))
    return groups.join(sizes, "group_id").select("id", "group_id", "group_size")


def low_rating_classifier(feedbacks: DataFrame, features: int = 1 << 16,
                          max_iter: int = 30) -> DataFrame:
    """Probability that a comment's rating is 1 or 2, scored on held-out rows.

    Rows whose id is divisible by 5 are held out; only the other rows' text and
    labels train the model: hashed counts of words and word pairs, IDF weights
    and a logistic regression. The comments and the training features are
    checkpointed once, since several steps and every optimizer iteration read them.
    """
    rows = materialize(feedbacks.filter(F.col("commentaire").isNotNull())
                       .select("id", "commentaire",
                               F.col("note_globale").isin(1, 2).cast("double").alias("label")))
    featurize = Pipeline(stages=[
        RegexTokenizer(inputCol="commentaire", outputCol="_tokens", pattern=r"\p{L}+",
                       gaps=False, toLowercase=True),
        NGram(n=2, inputCol="_tokens", outputCol="_pairs"),
        SQLTransformer(statement="SELECT *, concat(_tokens, _pairs) AS _terms FROM __THIS__"),
        HashingTF(inputCol="_terms", outputCol="_tf", numFeatures=features),
        IDF(inputCol="_tf", outputCol="features", minDocFreq=2),
    ])
    train_rows = rows.filter(F.col("id") % 5 != 0)
    scored_rows = rows.filter(F.col("id") % 5 == 0).drop("label")
    featurizer = featurize.fit(train_rows)
    train = materialize(featurizer.transform(train_rows).select("features", "label"))
    model = LogisticRegression(maxIter=max_iter, regParam=0.01).fit(train)
    return model.transform(featurizer.transform(scored_rows)).select(
        "id", vector_to_array("probability")[1].alias("p_low"))


def comment_topic_clusters(feedbacks: DataFrame, k: int = 8, seed: int = 7,
                           vocabulary: int = 1 << 13) -> DataFrame:
    """Cluster stored comments into k themes: (id, topic, leading_words) for each comment.

    Comments are compared by the direction of their TF-IDF vectors, so long and
    short ones on the same matter meet. A theme is named by the five words that
    weigh most in it; words outside the ``vocabulary`` most frequent ones and
    French stop words play no part.
    """
    # Stored, as the vocabulary, the weights and the vectors are each a pass over the comments.
    rows = materialize(feedbacks.filter(F.col("commentaire").isNotNull()).select("id", "commentaire"))
    features = Pipeline(stages=[
        RegexTokenizer(inputCol="commentaire", outputCol="_tokens", pattern=r"\p{L}{3,}",
                       gaps=False, toLowercase=True),
        StopWordsRemover(inputCol="_tokens", outputCol="_words",
                         stopWords=StopWordsRemover.loadDefaultStopWords("french")),
        CountVectorizer(inputCol="_words", outputCol="_tf", vocabSize=vocabulary, minDF=2, binary=True),
        IDF(inputCol="_tf", outputCol="_tfidf"),
        Normalizer(inputCol="_tfidf", outputCol="features"),
    ]).fit(rows)
    vectors = materialize(features.transform(rows).select("id", "features"))
    model = KMeans(k=k, seed=seed, predictionCol="topic").fit(vectors)
    words = features.stages[2].vocabulary
    names = [" ".join(words[i] for i in center.argsort()[::-1][:5]) for center in model.clusterCenters()]
    topic = F.col("topic").cast("int")
    return model.transform(vectors).select("id", topic.alias("topic"), F.element_at(
        F.array(*map(F.lit, names)), topic + 1).alias("leading_words"))


def sample_feedback_for_review(feedbacks: DataFrame, fraction: float = 0.01,
                               seed: int = 42) -> DataFrame:
    """Each row kept with probability ``fraction``, by a seeded hash of its id.

    The draw depends only on (seed, id), not on partitioning, so the same seed
    gives the same rows; every rating stratum is sampled at the same rate.
    """
    scale = 1 << 53
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(scale)) / F.lit(float(scale))
    return feedbacks.filter(u < fraction).select("id", "note_globale")
