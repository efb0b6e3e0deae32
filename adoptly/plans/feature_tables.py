"""Model-ready train and test feature tables per task mode.

A mode's tables are the 58 base features (57 for one species), the breed
components and, optionally, k image-embedding components. Both PCAs are
fitted on the mode's kept training rows only and applied to both splits, so
test rows never shape a fit. Columns are aligned by name: the training
columns in code-point order, test gaps filled with 0.0, then ``label`` on
train rows.

Tables are written below the session's shared storage, one folder per
(mode, split, backbone, k). A finished folder (``_SUCCESS`` present) is
reused unless ``force`` is set, so a rerun after a stop only builds what is
missing.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adoptly.operators import encode, features, tasks
from adoptly.plans import pca
from adoptly.presets import BREED_PCA_K, EMBEDDING_DIM, MODES
from adoptly.session import finished, input_path, stored_once
from adoptly.sources import tables


MAX_CONCURRENT_BUILDS = 6
MAX_CONCURRENT_EMBEDDING_BUILDS = 3


@dataclass
class FeatureTables:
    mode: str
    train: DataFrame            # PetID, features..., label
    test: DataFrame             # PetID, features...
    feature_names: list[str]
    breed_model: PipelineModel
    embedding_model: PipelineModel | None


def segment_vocabulary(breeds: DataFrame, species: int | None) -> list[int]:
    """Breed ids of one species, or all of them."""
    return encode.dictionary_ids(tasks.filter_segment(breeds, "Type", species), "BreedID")


def align_schema(df: DataFrame, feature_cols: list[str], keep: list[str]) -> DataFrame:
    """``keep`` columns, then ``feature_cols`` in code-point order; missing ones are 0.0."""
    present = set(df.columns)
    cols = [F.col(c).cast("double").alias(c) if c in present else F.lit(0.0).alias(c)
            for c in sorted(feature_cols)]
    return df.select(*keep, *cols)


def pca_columns(df: DataFrame, scores: str, prefix: str, k: int) -> DataFrame:
    arr = vector_to_array(scores)
    return df.select(*[c for c in df.columns if c != scores],
                     *[arr[i].alias(f"{prefix}{i}") for i in range(k)])


def mode_listings(spark: SparkSession, data_dir: str, mode_name: str) -> tuple[DataFrame, DataFrame]:
    """(kept labelled training rows with ``label``, test rows of the mode's species)."""
    mode = MODES[mode_name]
    train = tasks.single_mode_rows(tables.labelled_train_listings(spark, data_dir), mode).drop("mode")
    test = tasks.filter_segment(tables.distinct_listings(spark, data_dir, "test"), "Type", mode.species)
    return train, test


def shared_base_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base features of every distinct listing, written once per input and read back.

    All modes and runs select their rows from this one table, so the side-file
    JSON is parsed once; the written table also cuts the lineage.
    """
    return stored_once(features.base_features_from_tables(spark, data_dir), input_path(spark, data_dir, "base_features"))


def shared_vectors(spark: SparkSession, data_dir: str, backbone: str | None = None, dim: int = EMBEDDING_DIM) -> DataFrame:
    """(PetID, split, Type, AdoptionSpeed, embedding) of every distinct listing, written once per input and read back.

    Vectors outweigh all other columns. They are brought to their listings
    once; modes then choose rows by the columns beside them, without a join.
    """
    listings = tables.distinct_listings(spark, data_dir).select("PetID", "split", "Type", "AdoptionSpeed")
    aligned = features.align_embeddings(listings, features.embeddings_for_backbone(spark, data_dir, backbone), dim)
    return stored_once(aligned.join(listings, ["PetID", "split"]).select("PetID", "split", "Type", "AdoptionSpeed", "embedding"),
                       input_path(spark, data_dir, "vectors", f"backbone={backbone or 'only'}", f"dim={dim}"))


def build_mode_tables(spark: SparkSession, data_dir: str, mode_name: str, embedding_k: int = 0,
                      backbone: str | None = None, embedding_dim: int = EMBEDDING_DIM,
                      base_all: DataFrame | None = None, breed_model: PipelineModel | None = None,
                      embedding_model: PipelineModel | None = None) -> FeatureTables:
    """Feature tables of one mode: base features, breed PCA and optional embedding PCA.

    ``base_all`` is a stored base-feature table of all listings to share
    between modes; without it the mode's features are computed here. Given
    PCA models (for example reloaded ones) are applied instead of fitting.
    """
    mode = MODES[mode_name]
    train_l, test_l = mode_listings(spark, data_dir, mode_name)
    states = features.state_ids(spark, data_dir)
    names = features.base_feature_names(states, single_species=mode.species is not None)

    def base(listings: DataFrame) -> DataFrame:
        if base_all is not None:
            return base_all.join(listings.select("split", "PetID"), ["split", "PetID"]).select(
                "split", "PetID", *names)
        sent = tables.read_table(spark, data_dir, "sentiment_files")
        meta = tables.read_table(spark, data_dir, "metadata_files")
        return features.base_features(listings, sent, meta, states).select("split", "PetID", *names)

    vocab = segment_vocabulary(tables.read_table(spark, data_dir, "breed_labels"), mode.species)
    if breed_model is None:
        breed_model = pca.fit_pca(pca.breed_flags(train_l, vocab), "breeds", BREED_PCA_K)
    k_breed = breed_model.stages[0].getK()

    def breed_block(listings: DataFrame) -> DataFrame:
        scored = pca.project(breed_model, pca.breed_flags(listings.select("split", "PetID", "Breed1", "Breed2"), vocab),
                             "breeds").select("split", "PetID", "scores")
        return pca_columns(scored, "scores", "Breed_PCA_", k_breed)

    emb_model = embedding_model
    k_emb = 0
    if embedding_k > 0:
        stored = shared_vectors(spark, data_dir, backbone, embedding_dim)
        labelled = stored.where((F.col("split") == "train") & F.col("AdoptionSpeed").isNotNull())
        vectors = {split: rows.select("split", "PetID", array_to_vector("embedding").alias("embedding")) for split, rows in (
            ("train", tasks.single_mode_rows(labelled, mode)),
            ("test", tasks.filter_segment(stored.where(F.col("split") == "test"), "Type", mode.species)))}
        if emb_model is None:
            emb_model = pca.fit_pca(vectors["train"], "embedding", embedding_k)
        k_emb = emb_model.stages[0].getK()

    def emb_block(split: str) -> DataFrame:
        scored = pca.project(emb_model, vectors[split], "embedding").select("split", "PetID", "scores")
        return pca_columns(scored, "scores", "embed_pca_", k_emb)

    def assemble(listings: DataFrame, split: str) -> DataFrame:
        out = base(listings).join(breed_block(listings), ["split", "PetID"])
        if emb_model is not None:
            out = out.join(emb_block(split), ["split", "PetID"])
        return out

    feature_names = sorted(names + [f"Breed_PCA_{i}" for i in range(k_breed)]
                           + [f"embed_pca_{i}" for i in range(k_emb)])
    train = align_schema(assemble(train_l, "train"), feature_names, ["PetID"]).join(
        train_l.select("PetID", "label"), "PetID")
    test = align_schema(assemble(test_l, "test"), feature_names, ["PetID"])
    return FeatureTables(mode_name, train, test, feature_names, breed_model, emb_model)


def table_folder(spark: SparkSession, data_dir: str, mode: str, split: str, backbone: str, k: int) -> str:
    return input_path(spark, data_dir, "features", f"mode={mode}", f"backbone={backbone}", f"k={k}", f"split={split}")


def breed_pca_folder(spark: SparkSession, data_dir: str, mode: str) -> str:
    return input_path(spark, data_dir, "features", f"mode={mode}", "breed_pca")


def load_breed_pca(spark: SparkSession, data_dir: str, mode: str) -> PipelineModel:
    return PipelineModel.load(breed_pca_folder(spark, data_dir, mode))


RESULT_SCHEMA = T.StructType([
    T.StructField("mode", T.StringType()), T.StructField("split", T.StringType()),
    T.StructField("rows", T.LongType()), T.StructField("columns", T.IntegerType()),
    T.StructField("reused", T.BooleanType()),
])


def write_feature_tables(spark: SparkSession, data_dir: str, modes: list[str] | None = None,
                         embedding_k: int = 0, backbone: str | None = None, force: bool = False) -> DataFrame:
    """Write every mode's train and test tables; finished ones are reused unless forced.

    Returns (mode, split, rows, columns, reused), counted from the stored tables.
    """
    backbone_name = (pca.stored_backbone(spark, data_dir) if backbone is None else backbone) \
        if embedding_k > 0 else "none"
    modes = modes or list(MODES)
    paths = {(m, s): table_folder(spark, data_dir, m, s, backbone_name, embedding_k) for m in modes for s in ("train", "test")}
    todo = {key for key, p in paths.items() if force or not finished(spark, p)}
    base_all = shared_base_features(spark, data_dir) if todo else None
    if todo and embedding_k > 0:
        shared_vectors(spark, data_dir, backbone)  # before modes are built side by side

    def build(mode: str) -> None:
        splits = sorted(s for m, s in todo if m == mode)
        if not splits:
            return
        ft = build_mode_tables(spark, data_dir, mode, embedding_k, backbone if embedding_k > 0 else None,
                               base_all=base_all)
        # The fitted transforms are kept beside the tables, for scoring new listings later.
        ft.breed_model.write().overwrite().save(breed_pca_folder(spark, data_dir, mode))
        for split in splits:
            (ft.train if split == "train" else ft.test).write.mode("overwrite").parquet(paths[(mode, split)])

    # Modes are independent Spark jobs; submitting them together keeps the cluster busy. Each
    # embedding PCA aggregates a d x d covariance per task, so fewer of those run at once.
    workers = MAX_CONCURRENT_BUILDS if embedding_k == 0 else MAX_CONCURRENT_EMBEDDING_BUILDS
    with ThreadPoolExecutor(max_workers=min(len(modes), workers)) as pool:
        list(pool.map(build, modes))
    results = []
    for mode in modes:
        for split in ("train", "test"):
            stored = spark.read.parquet(paths[(mode, split)])
            n_cols = len([c for c in stored.columns if c not in ("PetID", "label")])
            results.append((mode, split, paths[(mode, split)], n_cols, (mode, split) not in todo))
    counts = {}
    for mode, split, path, _, _ in results:
        counts[(mode, split)] = spark.read.parquet(path).count()
    return spark.createDataFrame(
        [(m, s, counts[(m, s)], c, r) for m, s, _, c, r in results], RESULT_SCHEMA)


def write_feature_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All six modes' tables without embedding components, reusing finished output."""
    return write_feature_tables(spark, data_dir, embedding_k=0)


def read_feature_table(spark: SparkSession, data_dir: str, mode: str, split: str, backbone: str = "none",
                       k: int = 0) -> DataFrame:
    return spark.read.parquet(table_folder(spark, data_dir, mode, split, backbone, k))


def build_feature_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole preprocessing: every mode's aligned train and test tables with 64 embedding components.

    Returns the stored tables in long form (mode, split, PetID, feature, value),
    so one result covers modes of different widths.
    """
    write_feature_tables(spark, data_dir, embedding_k=64)
    backbone = pca.stored_backbone(spark, data_dir)
    parts = []
    for mode in MODES:
        for split in ("train", "test"):
            df = read_feature_table(spark, data_dir, mode, split, backbone, 64)
            cols = [c for c in df.columns if c not in ("PetID", "label")]
            parts.append(df.select(F.lit(mode).alias("mode"), F.lit(split).alias("split"), "PetID",
                                   (F.col("label") if "label" in df.columns else F.lit(None).cast("int"))
                                   .alias("label"),
                                   F.explode(F.map_from_arrays(F.array(*[F.lit(c) for c in cols]),
                                                               F.array(*[F.col(c) for c in cols])))
                                   .alias("feature", "value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
