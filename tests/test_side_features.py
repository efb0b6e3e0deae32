import json
import math

import pandas as pd

from adoptly.presets import ANNOTATION_COLS, SENTIMENT_COLS
from adoptly.streaming import side_features


class State:
    exists, get = False, None

    def update(self, value):
        self.exists, self.get = True, value


def test_a_late_index_opens_up_those_after_it():
    def image(idx, labels):
        return "metadata", idx, True, [1.0, labels, labels, 0.0, *[math.nan] * 5]

    state = State()

    def update(*events):
        batch = pd.DataFrame(events, columns=["kind", "idx", "valid", "features"])
        row = next(side_features.update_listing(("train", "a1"), iter([batch]), state)).to_dict("records")[0]
        assert (row["split"], row["PetID"]) == ("train", "a1")
        return dict(zip(SENTIMENT_COLS + ANNOTATION_COLS, row["features"]))

    first = update(image(1, 0.5), image(3, 0.9), ("sentiment", None, True, [0.1, 0.2, 0.3, 0.4, 5.0]))
    assert first["meta_top_label_score"] == 0.5 and first["meta_num_labels"] == 1.0
    second = update(image(2, 0.7), image(1, 0.99))
    assert second["meta_top_label_score"] == 0.9 and second["meta_num_labels"] == 3.0
    assert [second[c] for c in SENTIMENT_COLS] == [0.1, 0.2, 0.3, 0.4, 5.0]
    assert set(json.loads(state.get[0])["img"]) == {"1", "2", "3"}
