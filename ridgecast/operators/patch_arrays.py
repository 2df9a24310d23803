"""Flatten a batch of sparse patches into NumPy arrays, for the two operators that iterate within a patch."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class PatchPoints:
    """The flattened ``points`` of an Arrow batch of ``Tiling.sparse`` rows, sorted by patch and slot."""

    def __init__(self, batch: pa.RecordBatch, side: int):
        points = pc.list_flatten(batch["points"])
        patch_index = pc.list_parent_indices(batch["points"]).to_numpy()
        row, column = np.divmod(points.field("slot").to_numpy(), side)
        # Pad by one row and column so that neighbour lookups at a patch edge never wrap into another row or patch.
        self._stride = side + 1
        flat_index = (patch_index * self._stride + row) * self._stride + column
        sort_order = np.argsort(flat_index)
        self._address = flat_index[sort_order]
        self._points = points.take(sort_order)
        self._patch_columns = batch.drop_columns("points")
        self.patch = patch_index[sort_order]
        self.row = row[sort_order]
        self.column = column[sort_order]

    def values(self, field: str) -> np.ndarray:
        """Return a writable copy of one point field, with nulls converted to NaN."""
        return self._points.field(field).to_numpy(zero_copy_only=False, writable=True)

    def of_patch(self, name: str) -> np.ndarray:
        """Return a numeric patch-level column, repeated for each point in the patch."""
        return self._patch_columns[name].to_numpy()[self.patch]

    def neighbour(self, row_offset: int, col_offset: int) -> np.ndarray:
        """Return the index of each point's adjacent point in the same patch, or -1 if there is none.

        Positive offsets point north and east.
        """
        neighbour_address = self._address + row_offset * self._stride + col_offset
        indices = np.searchsorted(self._address, neighbour_address).clip(
            max=len(neighbour_address) - 1
        )
        return np.where(self._address[indices] == neighbour_address, indices, -1)

    def rows(
        self,
        point_indices: np.ndarray,
        keys: list[str],
        **columns: pa.Array | np.ndarray
    ) -> pa.RecordBatch:
        """Build an output batch with the patch ``keys`` of each selected point, followed by ``columns``."""
        patches = self._patch_columns.take(self.patch[point_indices])
        return pa.record_batch({**{name: patches[name] for name in keys}, **columns})
