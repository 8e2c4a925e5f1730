"""Walking over sorted rows group by group inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Rearrange batches that are sorted by ``keys`` so that no group is cut in two.

    Only the last group of a batch waits for the next one, so a task holds a batch and one group at most.
    """
    waiting: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        rows = batch[keys].to_numpy()
        cut = len(rows) - int(np.argmin(np.append((rows == rows[-1]).all(1)[::-1], False)))
        if waiting and (cut or (waiting[-1][keys].iloc[-1].to_numpy() != rows[-1]).any()):
            yield pd.concat([*waiting, batch.iloc[:cut]])
            waiting = []
        elif cut:
            yield batch.iloc[:cut]
        waiting.append(batch.iloc[cut:])
    if waiting:
        yield pd.concat(waiting)
