"""Write photons as GeoParquet, one file per granule, as a Spark data source.

Tasks write under names of their own, out of the way.  When all have ended, the commit
moves the files of the successful attempts to their places and lists them.  A task that
is repeated or run twice can therefore neither damage a file nor add one to the list.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from shoal.session import local_path, ship_package
from shoal.sources.sinks import refuse_empty

GEO_CRS = {
    "$schema": "https://proj.org/schemas/v0.7/projjson.schema.json",
    "type": "GeographicCRS",
    "name": "WGS 84 (CRS84)",
    "datum": {"type": "GeodeticReferenceFrame", "name": "World Geodetic System 1984",
              "ellipsoid": {"name": "WGS 84", "semi_major_axis": 6378137,
                            "inverse_flattening": 298.257223563}},
    "coordinate_system": {"subtype": "ellipsoidal", "axis": [
        {"name": "Geodetic longitude", "abbreviation": "Lon", "direction": "east",
         "unit": "degree"},
        {"name": "Geodetic latitude", "abbreviation": "Lat", "direction": "north",
         "unit": "degree"}]},
    "id": {"authority": "OGC", "code": "CRS84"},
}


def _wkb_points(lon: np.ndarray, lat: np.ndarray) -> pa.Array:
    n = len(lon)
    buf = np.zeros((n, 21), dtype=np.uint8)
    buf[:, 0] = 1
    buf[:, 1:5] = np.frombuffer(np.uint32(1).tobytes(), dtype=np.uint8)
    buf[:, 5:13] = np.ascontiguousarray(lon, dtype="<f8").view(np.uint8).reshape(n, 8)
    buf[:, 13:21] = np.ascontiguousarray(lat, dtype="<f8").view(np.uint8).reshape(n, 8)
    offsets = np.arange(0, 21 * (n + 1), 21, dtype=np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), n, [None, pa.py_buffer(offsets),
                                                        pa.py_buffer(buf.tobytes())])


def _sha256(fs: pafs.FileSystem, path: str, chunk: int = 8 << 20) -> str:
    h = hashlib.sha256()
    with fs.open_input_stream(path) as f:
        while True:
            block = f.read(chunk)
            if not block:
                break
            h.update(block)
    return h.hexdigest()


def _geo_metadata(bbox: list[float]) -> str:
    """GeoParquet file metadata: the WKB point column, its CRS and bounding box."""
    return json.dumps({"version": "1.0.0", "primary_column": "geometry", "columns": {
        "geometry": {"encoding": "WKB", "geometry_types": ["Point"], "crs": GEO_CRS,
                     "bbox": bbox}}})


FILES = pa.schema([("granule", pa.string()), ("photons", pa.int64()), ("checksum", pa.string()),
                   ("path", pa.string())])


@dataclass
class Written(WriterCommitMessage):
    """The files of one task: (granule, photons, checksum, where the task has put it)."""
    files: list[tuple[str, int, str, str]]


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Table]]:
    """(granule, photons) for the stretches of batches that belong to one granule."""
    for batch in batches:
        names = batch["granule"].to_numpy(zero_copy_only=False)
        starts = [0, *(np.flatnonzero(names[1:] != names[:-1]) + 1), len(names)]
        for a, b in zip(starts, starts[1:]):
            if b > a:
                yield names[a], pa.Table.from_batches([batch.slice(a, b - a)])


class GeoParquetWriter(DataSourceArrowWriter):
    """Streams granules, which must come together, into one Parquet writer each."""

    def __init__(self, out_dir: str):
        self.out_dir = out_dir

    def _store(self) -> tuple[pafs.FileSystem, str]:
        return pafs.FileSystem.from_uri(self.out_dir) if "://" in self.out_dir else (
            pafs.LocalFileSystem(), local_path(self.out_dir))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        fs, root = self._store()
        folder, files = f"{root}/_attempts/{uuid.uuid4().hex}", []
        fs.create_dir(folder, recursive=True)
        for granule, pieces in groupby(_pieces(iterator), lambda piece: piece[0]):
            path, writer, photons, box = f"{folder}/{granule.removesuffix('.h5')}.parquet", None, 0, []
            for _, table in pieces:
                lon, lat = (table[c].to_numpy() for c in ("lon_ph", "lat_ph"))
                table = table.append_column("geometry", _wkb_points(lon, lat))
                writer = writer or pq.ParquetWriter(path, table.schema, filesystem=fs)
                writer.write_table(table)
                photons += len(table)
                box.append([np.nanmin(lon), np.nanmin(lat), np.nanmax(lon), np.nanmax(lat)])
            low, high = np.nanmin(box, 0), np.nanmax(box, 0)
            # The bounding box is only known now, so the metadata goes into the footer.
            writer.add_key_value_metadata({"geo": _geo_metadata([*low[:2].tolist(), *high[2:].tolist()])})
            writer.close()
            files.append((granule, photons, _sha256(fs, path), path))
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        fs, root = self._store()
        rows = []
        for *row, path in (f for m in messages if m for f in m.files):
            final = f"{root}/{path.rsplit('/', 1)[1]}"
            fs.move(path, final)
            rows.append((*row, final))
        fs.create_dir(f"{root}/_files")
        columns = list(zip(*rows)) or [[]] * len(FILES)
        pq.write_table(pa.table([pa.array(c, f.type) for c, f in zip(columns, FILES)], FILES),
                       f"{root}/_files/files.parquet", filesystem=fs)

    def abort(self, messages: list[Written | None]) -> None:
        fs, _ = self._store()
        for *_, path in (f for m in messages if m for f in m.files):
            fs.delete_file(path)


class GeoParquetSource(DataSource):
    """``df.write.format("geoparquet-by-granule").mode("append").save(folder)``"""

    @classmethod
    def name(cls) -> str:
        return "geoparquet-by-granule"

    def writer(self, schema, overwrite: bool) -> GeoParquetWriter:
        return GeoParquetWriter(self.options["path"])


def geoparquet_sink(photons: DataFrame, out_dir: str) -> DataFrame:
    """Write one GeoParquet file per granule; returns (granule, photons, checksum, path).

    A granule is one file and so one task, which holds a batch of it at a time.
    """
    refuse_empty(photons, "geoparquet export")
    spark = photons.sparkSession
    ship_package(spark)
    spark.dataSource.register(GeoParquetSource)
    photons.repartition("granule").sortWithinPartitions("granule", "beam", "index_ph") \
        .write.format(GeoParquetSource.name()).mode("append").save(out_dir)
    return spark.read.parquet(f"{out_dir}/_files")
