"""Task modes, code domains and display names of the pet-adoption preset.

Every operator in the package takes column names and domains as arguments;
this module is the one place that fixes them for the listing schema.
"""

from __future__ import annotations

from dataclasses import dataclass

LABEL = "AdoptionSpeed"
ID = "PetID"
SPLIT = "split"


@dataclass(frozen=True)
class Mode:
    """A prediction task: which species to keep and which classes to learn."""

    name: str
    species: int | None
    classes: tuple[int, ...]

    @property
    def binary(self) -> bool:
        return len(self.classes) == 2

    @property
    def metric(self) -> str:
        return "auc" if self.binary else "qwk"


# The six task modes: species filter (1 dog, 2 cat, None for both) and the
# adoption-speed classes kept, in ascending order.
MODES: dict[str, Mode] = {
    "all_multiclass": Mode("all_multiclass", None, (0, 1, 2, 3, 4)),
    "all_4class": Mode("all_4class", None, (1, 2, 3, 4)),
    "dogs_extreme": Mode("dogs_extreme", 1, (0, 4)),
    "dogs_month_vs_100": Mode("dogs_month_vs_100", 1, (2, 4)),
    "dogs_adjacent": Mode("dogs_adjacent", 1, (2, 3)),
    "cats_month_vs_100": Mode("cats_month_vs_100", 2, (2, 4)),
}
BINARY_MODES = [m for m in MODES if MODES[m].binary]
MULTICLASS_MODES = [m for m in MODES if not MODES[m].binary]

# Display names of the adoption-speed classes 0-4.
SPEED_NAMES = {0: "Same day", 1: "1-7 days", 2: "8-30 days", 3: "31-90 days", 4: ">100 days"}
TYPE_NAMES = {1: "Dog", 2: "Cat"}
GENDER_NAMES = {1: "Male", 2: "Female", 3: "Mixed"}

NUMERIC_COLS = ["Age", "Quantity", "Fee", "VideoAmt", "PhotoAmt"]
COLOR_COLS = ["Color1", "Color2", "Color3"]
BREED_COLS = ["Breed1", "Breed2"]

# One-hot domains and the level each encoding leaves out. State takes its
# domain from the state dictionary and leaves out 41326.
ONE_HOT_DOMAINS: dict[str, list[int]] = {
    "Type": [1, 2],
    "Gender": [1, 2, 3],
    "Vaccinated": [1, 2, 3],
    "Dewormed": [1, 2, 3],
    "Sterilized": [1, 2, 3],
    "Health": [0, 1, 2, 3],
    "MaturitySize": [0, 1, 2, 3, 4],
    "FurLength": [0, 1, 2, 3],
}
ONE_HOT_DROPPED: dict[str, int] = {
    "Type": 2,
    "Gender": 3,
    "Vaccinated": 3,
    "Dewormed": 3,
    "Sterilized": 3,
    "Health": 1,
    "MaturitySize": 4,
    "FurLength": 3,
    "State": 41326,
}
# Order of the one-hot blocks in the feature table.
ONE_HOT_ORDER = [
    "Type", "Gender", "Vaccinated", "Dewormed", "Sterilized", "Health",
    "MaturitySize", "FurLength", "State",
]

SENTIMENT_COLS = [
    "sentiment_score", "sentiment_magnitude", "avg_sentence_score",
    "avg_sentence_magnitude", "num_sentences",
]
ANNOTATION_COLS = [
    "meta_top_label_score", "meta_mean_label_score", "meta_num_labels",
    "meta_dom_color_R", "meta_dom_color_G", "meta_dom_color_B",
    "meta_dom_color_frac", "meta_crop_confidence",
]

BREED_PCA_K = 15
EMBEDDING_PCA_K = 64
EMBEDDING_DIM = 1280

# Raw listing columns correlated with each breed component, in report order.
CORRELATION_COLS = [
    "Type", "MaturitySize", "FurLength", "Age", "Fee", "PhotoAmt", "Quantity",
    "Vaccinated", "Sterilized", "Health", "AdoptionSpeed",
]

# Feature groups by column-name prefix, for attribution summaries.
FEATURE_GROUPS: list[tuple[str, tuple[str, ...]]] = [
    ("numeric", ("Age", "Quantity", "Fee", "VideoAmt", "PhotoAmt")),
    ("one-hot", ("Type_", "Gender_", "Vaccinated_", "Dewormed_", "Sterilized_",
                 "Health_", "MaturitySize_", "FurLength_", "State_")),
    ("colour", ("Color_",)),
    ("sentiment", ("sentiment_", "avg_sentence_", "num_sentences")),
    ("annotation", ("meta_",)),
    ("breed", ("Breed_PCA_",)),
    ("image", ("embed_pca_",)),
]


def feature_group(name: str) -> str | None:
    """Group of a feature column; numeric names must match exactly."""
    for group, prefixes in FEATURE_GROUPS:
        if group == "numeric":
            if name in prefixes:
                return group
        elif any(name.startswith(p) for p in prefixes):
            return group
    return None
