"""Training, storing, scoring and evaluating graph classifiers.

A run is one row of ``model_runs`` or ``planned_runs``: the corpus (``news`` or
``reviews``), the model kind and its settings.  Training labels and splits
the corpus, fits vocabulary and PMI on the training documents, builds every
document's graph, fits with early stopping on the validation split and scores
the test split.  Each run's tables go to a folder of their own, which later
jobs and sessions find as the run's current model, as long as neither the
run's settings nor its input files change.
"""

from __future__ import annotations

import hashlib
from dataclasses import asdict, dataclass, fields, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph import session
from lexigraph.functions import text as tx
from lexigraph.operators import baseline as bl
from lexigraph.operators import graph_model as gm
from lexigraph.operators import graphs as gr
from lexigraph.operators import history as hs
from lexigraph.operators import labels as lb
from lexigraph.operators import metrics as mt
from lexigraph.operators import training as tr
from lexigraph.operators import vocab as vb
from lexigraph.plans.eval_jobs import TRAINING_CURVES_SQL
from lexigraph.plans.inputs import BUDGET, MAX_SIZE, MIN_FREQ, MIN_PMI, TOP_K, WINDOW, Inputs
from lexigraph.sources import corpora, ingest
from lexigraph.streaming import jobs as sj

SPLIT_SEED = 42
#: Epochs of a model that learns from all training documents, with none held back to choose by.
FULL_EPOCHS = 12


@dataclass(frozen=True)
class RunConfig(tr.Settings):
    """The settings of a run: its corpus, its graphs and its training.

    With ``validate`` false, no training document is held back.
    """

    run_id: int = 0
    dataset: str = "news"
    model_kind: str = "gcn"
    num_heads: int = 1
    window: int = WINDOW
    min_freq: int = MIN_FREQ
    min_pmi: float = MIN_PMI
    validate: bool = True


def run_configs(runs: DataFrame, dataset: str | None = None) -> list[RunConfig]:
    """The runs of a table of a few rows per experiment, optionally of one corpus."""
    names = [f.name for f in fields(RunConfig) if f.name != "validate"]
    if dataset:
        runs = runs.where(F.col("dataset") == dataset)
    runs = runs.withColumn("num_heads", F.coalesce("num_heads", F.lit(1)))
    return [RunConfig(**r.asDict()) for r in runs.select(*names).orderBy("run_id").collect()]


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- corpora and graphs

def labelled_corpus(inp: Inputs, dataset: str, validate: bool = True) -> DataFrame:
    """``(doc_id, text, label, label_id, split)`` with train, val (unless told not to) and test.

    Forum posts lose headers, signatures and quotes, so that no classifier
    learns from senders' names.  They keep their test subset and give a
    stratified tenth of their training subset to validation; reviews are
    split 72/8/20 by class.
    """
    if dataset == "news":
        docs = ingest.ingest_news(inp.table("news_posts"))
        parts = lb.stratified_split(docs.where("split = 'train'"), 0.0, 0.1, SPLIT_SEED)
        docs = (docs.join(parts.select("doc_id", F.col("split").alias("part")), "doc_id", "left")
                .withColumn("split", F.coalesce("part", "split")))
    elif dataset == "reviews":
        docs, _ = ingest.ingest_reviews(inp.table("review_rows"))
        docs = docs.join(lb.stratified_split(docs, 0.2, 0.1, SPLIT_SEED).select("doc_id", "split"), "doc_id")
    else:
        raise ValueError(f"unknown dataset {dataset!r}")
    split = F.col("split") if validate else F.when(F.col("split") == "val", "train").otherwise(F.col("split"))
    return docs.select("doc_id", "text", "label", "label_id", split.alias("split"))


def document_features(tokens: DataFrame, vocab: DataFrame, pmi: DataFrame, cfg: RunConfig) -> DataFrame:
    """``(doc_id, features)`` of all documents with a vocabulary term."""
    graph = gr.build_graphs(tokens, vocab, pmi, cfg.window, cfg.min_pmi, BUDGET, TOP_K,
                            path=session.run_folder(tokens.sparkSession, "edges"))
    return gm.graph_features(*graph, cfg.model_kind, cfg.num_heads)


class Corpora(Inputs):
    """Labelled corpora, fitted statistics and graphs that runs share, each built once."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._made: dict[tuple, tuple] = {}

    def _once(self, key: tuple, make):
        if key not in self._made:
            self._made[key] = make()
        return self._made[key]

    def labelled(self, dataset: str, validate: bool = True) -> DataFrame:
        return self._once((dataset, validate), lambda: self.keep(labelled_corpus(self, dataset, validate)))

    def files(self, dataset: str) -> str:
        """A fingerprint of the files behind a corpus: their names, sizes and times of change."""
        def make():
            total = []
            for name in ("news_posts" if dataset == "news" else "review_rows", "stop_terms"):
                file = [F.col(f"_metadata.file_{c}") for c in ("path", "size", "modification_time")]
                total.append(self.table(name).select(F.xxhash64(*file).alias("h")).distinct().agg(
                    F.sum(F.col("h").cast("decimal(20,0)"))).first()[0])
            return str(total)
        return self._once((dataset, "files"), make)

    def statistics(self, cfg: RunConfig) -> tuple[DataFrame, DataFrame, DataFrame]:
        """``(tokens, vocab, pmi)``: all documents' tokens, and what the run's training documents tell."""
        def make():
            docs = self.labelled(cfg.dataset, cfg.validate)
            tokens = self.keep(vb.tokenize(docs, self.stops, keep=("split",)))
            train = tokens.where("split = 'train'")
            vocab = self.keep(vb.build_vocab(vb.term_counts(train), cfg.min_freq, MAX_SIZE))
            return tokens, vocab, self.keep(vb.pmi(self.keep(vb.cooccurrence(train, vocab, cfg.window)), vocab))
        return self._once(("statistics", cfg.dataset, cfg.validate, cfg.window, cfg.min_freq), make)

    def fitted(self, cfg: RunConfig) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
        """``(vocab, pmi, nodes, edges)`` with the graphs of all documents."""
        def make():
            tokens, vocab, pmi = self.statistics(cfg)
            nodes, edges = gr.build_graphs(tokens, vocab, pmi, cfg.window, cfg.min_pmi, BUDGET, TOP_K,
                                           path=session.run_folder(self.spark, "edges"))
            return vocab, pmi, self.keep(nodes), edges
        return self._once((cfg.dataset, cfg.validate, cfg.window, cfg.min_freq, cfg.min_pmi), make)


# ---------------------------------------------------------------- training

@dataclass
class StoredModel:
    """A run's tables as :func:`train_run` wrote them."""

    config: RunConfig
    vocab: DataFrame
    pmi: DataFrame
    classes: DataFrame
    network: tr.Network

    def log_probs(self, features: DataFrame) -> DataFrame:
        return tr.log_probabilities(features, self.network)


def save_model(spark: SparkSession, folder: str, cfg: RunConfig, vocab: DataFrame, pmi: DataFrame,
               classes: DataFrame, network: tr.Network) -> None:
    """Write vocabulary, PMI, classes, settings and weights as tables."""
    vocab.write.parquet(f"{folder}/vocab")
    pmi.write.parquet(f"{folder}/pmi")
    classes.select("label", "label_id").write.parquet(f"{folder}/classes")
    kinds = {"int": "long", "float": "double", "str": "string", "bool": "boolean"}
    spark.createDataFrame([asdict(cfg)], ", ".join(f"{f.name} {kinds[f.type]}" for f in fields(cfg))).write.parquet(
        f"{folder}/config")
    spark.createDataFrame(tr.network_rows(network), "layer string, row int, values array<double>").write.parquet(
        f"{folder}/weights")


def load_model(spark: SparkSession, folder: str) -> StoredModel:
    """Read the tables that :func:`save_model` wrote."""
    read = lambda name: spark.read.parquet(f"{folder}/{name}")
    return StoredModel(RunConfig(**read("config").first().asDict()), read("vocab"), read("pmi"), read("classes"),
                       tr.read_network(read("weights")))


def scored_documents(log_probs: DataFrame, docs: DataFrame, run_id: int) -> DataFrame:
    """Scores with true classes, as the evaluation operators read them."""
    rows = log_probs.join(docs.select("doc_id", "label_id"), "doc_id")
    return gm.scored(rows.select(F.lit(run_id).cast("long").alias("run_id"), "doc_id", "label_id",
                                 F.transform("log_probs", F.exp).alias("probabilities")))


def write_evaluation(found: DataFrame, docs: DataFrame, folder: str) -> None:
    """Write report, confusion grid, predictions with their texts, and the wrong ones."""
    mt.classification_report(found).write.parquet(f"{folder}/report")
    mt.confusion_matrix(found).write.parquet(f"{folder}/confusion")
    mt.prediction_audit(found, docs.select("doc_id", "text")).write.parquet(f"{folder}/documents")
    found.sparkSession.read.parquet(f"{folder}/documents").where("NOT correct").write.parquet(f"{folder}/mistakes")


def train_run(inp: Corpora, cfg: RunConfig) -> str:
    """Train one run end to end; returns the folder of its model and results."""
    spark = inp.spark
    folder = session.run_folder(spark, f"run-{cfg.run_id}")
    docs = inp.labelled(cfg.dataset, cfg.validate)
    vocab, pmi, nodes, edges = inp.fitted(cfg)
    classes = docs.select("label", "label_id").distinct()
    features = gm.graph_features(nodes, edges, cfg.model_kind, cfg.num_heads)
    rows = ingest.write_table(features.join(docs.select("doc_id", "label_id", "split"), "doc_id"), f"{folder}/features")
    fit = tr.fit_classifier(rows, classes.count(), cfg)
    save_model(spark, f"{folder}/model", cfg, vocab, pmi, classes, fit.network)

    stored = load_model(spark, f"{folder}/model")
    test = rows.where("split = 'test'").select("doc_id", "features")
    ingest.write_table(scored_documents(stored.log_probs(test), docs, cfg.run_id), f"{folder}/scored")
    found = spark.read.parquet(f"{folder}/scored")
    write_evaluation(found, docs, folder)
    tested = [(None, "test", r["loss"], r["accuracy"], r["f1"]) for r in gm.losses(found).collect()]
    history = spark.createDataFrame(fit.history + tested,
                                    "epoch int, split string, loss double, accuracy double, f1 double")
    history.select(F.lit(cfg.run_id).cast("long").alias("run_id"), "split", "epoch", "loss", "accuracy",
                   "f1").write.parquet(f"{folder}/history")

    sizes = docs.groupBy().agg(*[F.count_if(F.col("split") == s).alias(f"n_{s}") for s in ("train", "val", "test")])
    none = sizes.select(F.lit(cfg.run_id).cast("long").alias("run_id"), F.lit(0).alias("n_dropped"))
    totals = mt.summary_metrics(found, none).join(mt.log_loss(found).select("run_id", "loss"), "run_id")
    (sizes.join(totals, how="left")
     .select(F.lit(cfg.run_id).cast("long").alias("run_id"), F.lit(cfg.model_kind).alias("model_kind"),
             "n_train", "n_val", "n_test", F.coalesce("n_scored", F.lit(0)).cast("long").alias("n_scored"),
             F.lit(fit.epoch).alias("selected_epoch"), "loss", "accuracy", "precision", "recall", "f1")
     .write.parquet(f"{folder}/metrics"))
    session.publish(spark, model_name(inp, cfg), inp.root, folder)
    return folder


def model_name(inp: Corpora, cfg: RunConfig) -> str:
    """The name of a run's model, which changes with its settings and input files."""
    inputs = hashlib.sha256(f"{cfg} {inp.files(cfg.dataset)}".encode()).hexdigest()[:16]
    return f"model-{cfg.run_id}-{inputs}"


def trained_folder(inp: Corpora, cfg: RunConfig) -> str:
    """The current folder of a run, which is trained if it wasn't with these settings and files."""
    return session.published(inp.spark, model_name(inp, cfg), inp.root) or train_run(inp, cfg)


def _tables(spark: SparkSession, folders: list[str], name: str) -> DataFrame:
    return _union([spark.read.parquet(f"{f}/{name}") for f in folders])


def train_graph_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Train every run of ``model_runs``; returns the test classification reports."""
    inp = Corpora(spark, root)
    folders = [train_run(inp, cfg) for cfg in run_configs(inp.table("model_runs"))]
    return _tables(spark, folders, "report").select("run_id", "name", "precision", "recall", "f1", "support")


def train_graph_classifier_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Train every planned review run; returns set sizes, kept epoch and test metrics."""
    inp = Corpora(spark, root)
    return _tables(spark, [train_run(inp, cfg) for cfg in run_configs(inp.table("planned_runs"), "reviews")],
                   "metrics")


def training_history(spark: SparkSession, root: str) -> DataFrame:
    """Train every planned forum run; returns loss, accuracy and F1 of each epoch and the test."""
    inp = Corpora(spark, root)
    return _tables(spark, [train_run(inp, cfg) for cfg in run_configs(inp.table("planned_runs"), "news")],
                   "history")


# ---------------------------------------------------------------- prediction

PRED_COLUMNS = ["doc_id", "pred_id", "pred_label", "confidence", "probabilities"]


def predictions(scores: DataFrame, classes: DataFrame, ids: DataFrame, id_col: str = "doc_id"):
    """``(id, pred_id, pred_label, confidence, probabilities)`` for every id.

    The class of the first largest probability wins; probabilities map
    class names to values.  An id without a score is 'unknown' with
    confidence 0 and zero probabilities.
    """
    names = classes.agg(F.array_sort(F.collect_list(F.struct("label_id", F.col("label")
                                                             .cast("string").alias("label"))))
                        .alias("cls"))
    probs = F.transform("log_probs", lambda v: F.exp(v))
    scored = (scores.select(F.col("doc_id").alias(id_col), probs.alias("p"))
              .crossJoin(F.broadcast(names)))
    pred = (F.array_position("p", F.array_max("p")) - 1).cast("int")
    labelled = scored.select(
        id_col, pred.alias("pred_id"),
        F.get(F.col("cls"), pred)["label"].alias("pred_label"),
        F.array_max("p").alias("confidence"),
        F.map_from_arrays(F.transform("cls", lambda c: c["label"]), "p").alias("probabilities"))
    zeros = F.map_from_arrays(F.transform("cls", lambda c: c["label"]),
                              F.transform("cls", lambda c: F.lit(0.0)))
    missing = (ids.select(id_col).join(labelled.select(id_col), id_col, "left_anti")
               .crossJoin(F.broadcast(names))
               .select(id_col, F.lit(None).cast("int").alias("pred_id"),
                       F.lit("unknown").alias("pred_label"), F.lit(0.0).alias("confidence"),
                       zeros.alias("probabilities")))
    return labelled.unionByName(missing)


def score_texts(inp: Corpora, docs: DataFrame, stored: StoredModel) -> DataFrame:
    """``(doc_id, log_probs)`` of the documents with a term of the model's vocabulary."""
    tokens = inp.keep(vb.tokenize(docs, inp.stops, keep=()))
    return stored.log_probs(document_features(tokens, stored.vocab, stored.pmi, stored.config))


def predict_documents(spark: SparkSession, root: str) -> DataFrame:
    """Class, confidence and probabilities of every test document of each run."""
    inp = Corpora(spark, root)
    parts = []
    for cfg in run_configs(inp.table("model_runs")):
        stored = load_model(spark, f"{trained_folder(inp, cfg)}/model")
        docs = inp.labelled(cfg.dataset).where("split = 'test'")
        parts.append(predictions(score_texts(inp, docs, stored), stored.classes, docs)
                     .select(F.lit(cfg.run_id).cast("long").alias("run_id"), *PRED_COLUMNS))
    return _union(parts)


def evaluate_saved_model(spark: SparkSession, root: str) -> DataFrame:
    """Score each stored model on its test split and write its evaluation tables."""
    inp = Corpora(spark, root)
    folders = []
    for cfg in run_configs(inp.table("model_runs")):
        stored = load_model(spark, f"{trained_folder(inp, cfg)}/model")
        docs = inp.labelled(cfg.dataset).where("split = 'test'")
        folders.append(session.run_folder(spark, f"evaluation-{cfg.run_id}"))
        found = ingest.write_table(scored_documents(score_texts(inp, docs, stored), docs, cfg.run_id),
                                   f"{folders[-1]}/scored")
        write_evaluation(found, docs, folders[-1])
        session.publish(spark, f"evaluation-{cfg.run_id}", root, folders[-1])
    return _tables(spark, folders, "report").select("run_id", "name", "precision", "recall", "f1", "support")


def save_model_tables(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each stored model table, read back from storage."""
    inp = Corpora(spark, root)
    return _union([
        spark.read.parquet(f"{trained_folder(inp, cfg)}/model/{name}").groupBy().agg(
            F.lit(cfg.run_id).cast("long").alias("run_id"), F.lit(name).alias("table"), F.count("*").alias("n_rows"))
        for cfg in run_configs(inp.table("model_runs")) for name in ("vocab", "pmi", "classes", "config", "weights")])


def class_scores(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """Class log-probabilities of every forum post from a trained model of ``kind``.

    The model learns from all posts outside the test subset.  Posts without a
    vocabulary term get null.
    """
    inp = Corpora(spark, root)
    cfg = scoring_config(inp, kind)
    stored = load_model(spark, f"{trained_folder(inp, cfg)}/model")
    docs = inp.labelled("news", cfg.validate)
    features = gm.graph_features(*inp.fitted(cfg)[2:], kind, cfg.num_heads)
    return docs.select("doc_id").join(stored.log_probs(features), "doc_id", "left")


def scoring_config(inp: Inputs, kind: str) -> RunConfig:
    """The first forum run of this kind in ``model_runs``, else default settings, on all training posts."""
    runs = [cfg for cfg in run_configs(inp.table("model_runs"), "news") if cfg.model_kind == kind]
    default = RunConfig(run_id=-1 - sorted(gm.LAYERS).index(kind), model_kind=kind, num_heads=8 if kind == "gat" else 1)
    return replace((runs or [default])[0], max_epochs=FULL_EPOCHS, validate=False)


def score_gcn(spark: SparkSession, root: str) -> DataFrame:
    """Class log-probabilities of every forum post from the convolutional model."""
    return class_scores(spark, root, "gcn")


def score_gat(spark: SparkSession, root: str) -> DataFrame:
    """Class log-probabilities of every forum post from the attention model."""
    return class_scores(spark, root, "gat")


def score_sage(spark: SparkSession, root: str) -> DataFrame:
    """Class log-probabilities of every forum post from the neighbour-mean model."""
    return class_scores(spark, root, "sage")


def polarity_file_results(spark: SparkSession, root: str) -> DataFrame:
    """Metrics of each planned review classifier on the labelled polarity files.

    Lines whose normalised text is also a review are counted as known and not
    tested.  The predictions are written to a folder of their own for each run.
    """
    inp = Corpora(spark, root)
    text = tx.normalize(F.col("text")).alias("norm")
    lines = inp.keep(ingest.ingest_polarity(inp.table("polarity_lines")).where("label IS NOT NULL").select(
        "doc_id", "text", "label", text))
    reviews = inp.table("review_rows").where("text IS NOT NULL").select(text).distinct()
    docs = inp.keep(lines.join(reviews, "norm", "left_anti").drop("norm"))
    n_docs = docs.count()
    counts = {"n_known": lines.count() - n_docs, "n_docs": n_docs}
    parts = []
    for cfg in run_configs(inp.table("planned_runs"), "reviews"):
        stored = load_model(spark, f"{trained_folder(inp, cfg)}/model")
        labelled = docs.join(F.broadcast(stored.classes), "label")
        found = ingest.write_table(scored_documents(score_texts(inp, docs, stored), labelled, cfg.run_id),
                                   f"{session.run_folder(spark, f'polarity-{cfg.run_id}')}/scored")
        run = spark.range(1).select(F.lit(cfg.run_id).cast("long").alias("run_id"), F.lit(cfg.model_kind).alias("model_kind"),
                                    *[F.lit(n).cast("long").alias(name) for name, n in counts.items()])
        totals = mt.summary_metrics(found, run.select("run_id", F.lit(0).alias("n_dropped"))).drop("n_dropped")
        parts.append(run.join(totals, "run_id", "left").join(mt.log_loss(found).select("run_id", "loss"), "run_id", "left").select(
            *run.columns, F.coalesce("n_scored", F.lit(0)).cast("long").alias("n_scored"), "loss", "accuracy", "precision", "recall", "f1"))
    return _union(parts)


def word_count_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Class and confidence of every forum test post by its word counts alone."""
    inp = Corpora(spark, root)
    tokens = inp.keep(vb.tokenize(inp.labelled("news", False), inp.stops, keep=("label_id", "split")))
    train, test = (tokens.where(F.col("split") == split) for split in ("train", "test"))
    vocab = inp.keep(vb.build_vocab(vb.term_counts(train), MIN_FREQ, MAX_SIZE))
    found = bl.classify_word_counts(test, vocab, *bl.fit_word_counts(train, vocab))
    return test.select("doc_id", "label_id").join(found, "doc_id")


# ---------------------------------------------------------------- inference path

def classify(requests: DataFrame, stored: StoredModel, stops, lemmas: DataFrame,
             max_length: int = 100) -> DataFrame:
    """Classify texts as one node that holds the counts of their first ``max_length`` lemmas."""
    texts = requests.select(F.col("request_id").alias("doc_id"), "text")
    lemmas = vb.lemmatize(texts, stops, lemmas).select("doc_id", F.col("lemmas").alias("tokens"))
    bags = vb.bag_of_words(vb.encode_tokens(lemmas, stored.vocab, max_length))
    scores = stored.log_probs(gm.bag_features(bags, stored.vocab, stored.config.num_heads))
    return predictions(scores, stored.classes, texts).withColumnRenamed("doc_id", "request_id")


def classify_texts(spark: SparkSession, root: str) -> DataFrame:
    """Classify each request (first delivery) with the best model of its dataset."""
    inp = Corpora(spark, root)
    run = request_classifier(stored_models(inp), inp.stops, corpora.lemma_table(inp.table("lemma_forms")))
    return run(corpora.request_texts(inp.table("score_requests")))


def stored_models(inp: Corpora) -> dict[str, StoredModel]:
    """Each dataset's model with the highest F1 on held-out documents; ties go to the first run."""
    best: dict[str, tuple[float, str]] = {}
    for cfg in run_configs(inp.table("model_runs")):
        folder = trained_folder(inp, cfg)
        f1 = inp.spark.read.parquet(f"{folder}/metrics").first()["f1"] or 0.0
        if cfg.dataset not in best or f1 > best[cfg.dataset][0]:
            best[cfg.dataset] = f1, folder
    return {dataset: load_model(inp.spark, f"{folder}/model") for dataset, (_, folder) in best.items()}


def request_classifier(models: dict[str, StoredModel], stops, lemmas: DataFrame):
    """A function classifying requests with the model of their dataset."""
    def run(requests: DataFrame) -> DataFrame:
        out = None
        for dataset, stored in models.items():
            preds = classify(requests.filter(F.col("dataset") == dataset), stored, stops, lemmas)
            preds = preds.withColumn("run_id", F.lit(stored.config.run_id).cast("long"))
            out = preds if out is None else out.unionByName(preds)
        known = list(models)
        rest = requests.filter(~F.col("dataset").isin(known) if known else F.lit(True)).select(
            "request_id", F.lit(None).cast("long").alias("run_id"),
            F.lit(None).cast("int").alias("pred_id"), F.lit("unknown").alias("pred_label"),
            F.lit(0.0).alias("confidence"),
            F.create_map().cast("map<string,double>").alias("probabilities"))
        out = rest if out is None else out.select(*rest.columns).unionByName(rest)
        return out.select("request_id", "run_id", "pred_id", "pred_label", "confidence",
                          "probabilities")
    return run


def stream_score_requests(spark: SparkSession, root: str) -> DataFrame:
    """Classify arriving requests once per id and append the predictions."""
    inp = Corpora(spark, root)
    run = request_classifier(stored_models(inp), inp.stops, corpora.lemma_table(inp.table("lemma_forms")))
    folder = session.run_folder(spark, "scored-requests")
    requests = sj.request_table(spark, f"{folder}/requests")
    sj.score_requests(sj.table_stream(spark, root, "score_requests"), requests,
                      f"{folder}/predictions", run, f"{folder}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{folder}/predictions").drop("batch")


# ---------------------------------------------------------------- restarting

def restart_state(history: DataFrame, runs: DataFrame) -> DataFrame:
    """Where each run restarts: its early-stopping state after its logged epochs.

    ``history`` is the merged epoch log.  Per run: the last logged
    validation epoch, the selected (checkpoint) epoch, whether it stopped,
    epochs since the last improvement, the best values so far, and the next
    epoch with its cosine learning rate (null once stopped).
    """
    curves = hs.training_curves(history, runs)

    def clean(c):
        return F.when(F.isnan(c), None).otherwise(F.col(c))

    per_run = curves.groupBy("run_id").agg(
        F.max("epoch").alias("last_epoch"),
        F.max(F.when(F.col("selected"), F.col("epoch"))).alias("selected_epoch"),
        F.max(F.col("stopped").cast("int")).cast("boolean").alias("stopped"),
        F.max(F.when(F.col("improved"), F.col("epoch"))).alias("_last_imp"),
        F.min(clean("loss")).alias("best_loss"), F.max(clean("accuracy")).alias("best_accuracy"),
        F.max(clean("f1")).alias("best_f1"))
    cos = F.lit(1e-5) + (F.col("learning_rate") - 1e-5) * (
        F.cos(F.lit(3.141592653589793) * F.col("last_epoch") / F.col("max_epochs")) + 1) / 2
    return (per_run.join(runs.select("run_id", "learning_rate", "max_epochs"), "run_id")
            .select("run_id", "last_epoch", "selected_epoch", "stopped",
                    (F.col("last_epoch") - F.coalesce("_last_imp", F.lit(0))).alias("since_improved"),
                    "best_loss", "best_accuracy", "best_f1",
                    F.when(~F.col("stopped") & (F.col("last_epoch") < F.col("max_epochs")),
                           F.col("last_epoch") + 1).alias("next_epoch"),
                    F.when(~F.col("stopped") & (F.col("last_epoch") < F.col("max_epochs")), cos)
                    .alias("next_learning_rate")))


def restart_points(spark: SparkSession, root: str) -> DataFrame:
    """Where every logged run would restart."""
    inp = Inputs(spark, root)
    return restart_state(hs.merge_epoch_log(inp.table("epoch_log")), inp.table("model_runs"))


RESTART_POINTS_SQL = f"""WITH c AS ({TRAINING_CURVES_SQL}),
r AS (
  SELECT run_id, max(epoch) AS last_epoch, max(CASE WHEN selected THEN epoch END) AS selected_epoch,
         bool_or(stopped) AS stopped, max(CASE WHEN improved THEN epoch END) AS last_imp,
         min(CASE WHEN NOT isnan(loss) THEN loss END) AS best_loss,
         max(CASE WHEN NOT isnan(accuracy) THEN accuracy END) AS best_accuracy,
         max(CASE WHEN NOT isnan(f1) THEN f1 END) AS best_f1
  FROM c GROUP BY run_id)
SELECT r.run_id, r.last_epoch, r.selected_epoch, r.stopped,
       r.last_epoch - coalesce(r.last_imp, 0) AS since_improved,
       r.best_loss, r.best_accuracy, r.best_f1,
       CASE WHEN NOT r.stopped AND r.last_epoch < m.max_epochs THEN r.last_epoch + 1 END AS next_epoch,
       CASE WHEN NOT r.stopped AND r.last_epoch < m.max_epochs
            THEN 1e-5 + (m.learning_rate - 1e-5)
                 * (cos(pi() * r.last_epoch / m.max_epochs) + 1) / 2 END AS next_learning_rate
FROM r JOIN model_runs m USING (run_id)"""
