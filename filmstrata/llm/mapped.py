"""Memory-mapped token file readers with zero-copy random access to training sequences."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from filmstrata.llm.words import lengths_to_offsets


class MemoryMappedSequences:
    """Random-access reader for the sequences in one local file."""

    def __init__(self, path: str):
        # Close the handle to stay under the process's open file limit; the mapping remains valid.
        with pa.memory_map(path) as source:
            self._table = pa.ipc.open_stream(source).read_all()

    def __len__(self) -> int:
        return len(self._table)

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the input ids and attention mask of one sequence."""
        return (
            self._table["input_ids"][number].values.to_numpy(),
            self._table["attention_mask"][number].values,
        )


class MemoryMappedCorpus:
    """Random-access reader for all sequences in a local or mounted folder, in file order. Files are mapped lazily."""

    def __init__(self, folder: str):
        manifest = pq.read_table(f"{folder}/manifest").sort_by("file")
        self._folder = folder
        self._files = manifest.to_pylist()
        self._firsts = lengths_to_offsets(manifest["n_sequences"].to_numpy())
        self._mapped: dict[str, MemoryMappedSequences] = {}

    def __len__(self) -> int:
        return int(self._firsts[-1])

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the input ids and attention mask of one sequence. Raise an error if its file is truncated."""
        number = range(len(self))[number]
        file_index = np.searchsorted(self._firsts, number, side="right") - 1
        name, expected_count = (
            self._files[file_index][field] for field in ("file", "n_sequences")
        )
        if name not in self._mapped:
            self._mapped[name] = MemoryMappedSequences(f"{self._folder}/{name}")
        if len(self._mapped[name]) < expected_count:
            raise OSError(
                f"{name} lacks some of the {expected_count} sequences that the manifest lists"
            )
        return self._mapped[name][number - self._firsts[file_index]]

    def __reduce__(self) -> tuple:
        """Pickle only the folder path, so each data loader worker maps the files itself."""
        return type(self), (self._folder,)
