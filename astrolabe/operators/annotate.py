"""Annotated copies of FITS products: enrichment cards in the primary header and a survey item table.

Per product, the cards and items to add are bounded (one set per request and
one row per survey item), so they are gathered per product and each copy is
written by an executor under a new path; originals are never opened for
writing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from astrolabe.session import materialize
from astrolabe.sources import fits

# Structural keywords that a writer regenerates rather than copies.
STRUCTURAL = {"SIMPLE", "BITPIX", "NAXIS", "NAXIS1", "NAXIS2", "NAXIS3", "EXTEND", "END", "XTENSION", "PCOUNT",
              "GCOUNT"}

OUT_SCHEMA = T.StructType([
    T.StructField("product_id", T.StringType()), T.StructField("n_cards", T.LongType()),
    T.StructField("n_items", T.LongType()), T.StructField("out_path", T.StringType()),
])


def _write(out_dir: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            done = []
            for r in pdf.itertuples(index=False):
                cards = [fits.card("SIMPLE", True), fits.card("BITPIX", 8), fits.card("NAXIS", 0),
                         fits.card("EXTEND", True)]
                for c in (r.cards if r.cards is not None else []):
                    if c["key"] and c["key"] not in STRUCTURAL:
                        cards.append(fits.card(c["key"], c["value"] if c["value"] is not None else "",
                                               c["comment"]))
                added = list(r.added) if r.added is not None else []
                cards.append(_added_cards(added))
                items = list(r.items) if r.items is not None else []
                path = f"{out_dir}/{r.name}"
                af = fits.AtomicFile(path)
                try:
                    af.fh.write(fits.header_block(cards))
                    if items:
                        _items_table(af.fh, items)
                    af.commit()
                except Exception:
                    af.abort()
                    raise
                done.append({"product_id": r.product_id, "n_cards": len(added), "n_items": len(items),
                             "out_path": path})
            if done:
                yield pd.DataFrame(done)
    return run


def _added_cards(added: list[dict]) -> bytes:
    return b"".join(fits.card(c["keyword"], c["text_value"] if c["text_value"] is not None else float(c["num_value"]))
                    for c in added)


def _items_table(fh, items: list[dict]) -> None:
    widths = [max(1, *(len((i[name] or "").encode()) for i in items)) for name in ("item", "value")]
    table = fits.TableHDU(fh, [("ITEM", f"{widths[0]}A"), ("VALUE", f"{widths[1]}A")], [fits.card("EXTNAME", "OBSERVATION")])
    table.write({"ITEM": [i["item"] for i in items], "VALUE": [i["value"] for i in items]})
    table.close()


def whole_end(content: bytes | None) -> int | None:
    """Where the last header unit of a FITS file ends, or None if it is no FITS file or ends inside a unit."""
    units = fits.header_units(content)
    if not units or not units[-1]["complete"]:
        return None
    end = units[-1]["data_offset"] + units[-1]["data_bytes"]
    end += -end % fits.BLOCK
    rest = content[end:end + 8]
    return None if rest and b"XTENSION".startswith(rest) else end


def enhanced_copy(content: bytes, end: int, added: list[dict], items: list[dict], path: str) -> list[dict]:
    """Write a copy with more cards in its primary header and a table of items behind its last unit.

    All other bytes stay as they are. Returns what the header units of the written file hold.
    """
    _, cards_end = fits.header_values(content, 0)
    data = cards_end + -cards_end % fits.BLOCK
    copy = fits.AtomicFile(path)
    try:
        copy.fh.write(fits.header_block([content[:cards_end - fits.CARD], _added_cards(added)]))
        copy.fh.write(content[data:end].ljust(end - data, b"\0"))
        if items:
            _items_table(copy.fh, items)
        copy.fh.write(content[end:])
        copy.commit()
    except Exception:
        copy.abort()
        raise
    written = fits.read_file(path)
    _, new_end = fits.header_values(written, 0)
    units = fits.header_units(written)
    own = len(units) - bool(items)
    return [{"hdu": k, "data_md5": hashlib.md5(written[u["data_offset"]:u["data_offset"] + u["data_bytes"]]).hexdigest()
             if k < own else None, "n_added": 0 if k else (new_end - cards_end) // fits.CARD,
             "n_items": u["dims"][1] if k == own else None, "header": u["header"]} for k, u in enumerate(units)]


COPY_UNITS = "array<struct<hdu:int,data_md5:string,n_added:int,n_items:int,header:map<string,string>>>"
#: Whole files handed to Python at a time.
FILES_AT_ONCE = 16


def enhance_files(files: DataFrame, cards: DataFrame, items: DataFrame, out_dir: str) -> DataFrame:
    """Write an enhanced copy of each whole FITS file, and describe the copies by their header units.

    ``files`` has ``product_id``, ``name`` and ``content``, ``cards`` and ``items`` the cards and survey items of
    each product. Returns ``product_id``, ``out_path`` and ``units``; both are null for a file that is not FITS or
    ends inside a header or data, which gets no copy. Copies lie in one folder per original path, so that equal
    names do not meet. The input is only read.
    """
    added = cards.groupBy("product_id").agg(
        F.sort_array(F.collect_list(F.struct("keyword", "text_value", "num_value"))).alias("added"))
    listed = items.groupBy("product_id").agg(F.sort_array(F.collect_list(F.struct("item", "value"))).alias("items"))
    rows = files.select("product_id", "name", "content").join(added, "product_id", "left").join(listed, "product_id", "left")
    schema = T.StructType.fromDDL(f"product_id string, out_path string, units {COPY_UNITS}")
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, FILES_AT_ONCE):
                done = []
                for r in batch.slice(at, FILES_AT_ONCE).to_pylist():
                    end = whole_end(r["content"])
                    path = f"{out_dir}/{hashlib.md5(r['product_id'].encode()).hexdigest()}/{r['name']}"
                    units = None if end is None else enhanced_copy(
                        r["content"], end, r["added"] or [], r["items"] or [], path)
                    done.append({"product_id": r["product_id"], "out_path": path if units else None, "units": units})
                yield pa.RecordBatch.from_pylist(done, arrow)

    return materialize(rows.mapInArrow(run, schema))


def annotate_products(products: DataFrame, cards: DataFrame, items: DataFrame, out_dir: str) -> DataFrame:
    """Write one annotated copy per FITS product; returns what was added to each copy."""
    fits_products = products.where(F.col("format") == "FITS").select(
        "product_id", "name", F.expr("try_element_at(filter(hdus, h -> h.hdu = 0), 1).cards").alias("cards"))
    added = cards.groupBy("product_id").agg(
        F.sort_array(F.collect_list(F.struct("keyword", "text_value", "num_value"))).alias("added"))
    its = items.groupBy("product_id").agg(F.sort_array(F.collect_list(F.struct("item", "value"))).alias("items"))
    rows = fits_products.join(added, "product_id", "left").join(its, "product_id", "left")
    return materialize(rows.mapInPandas(_write(out_dir), OUT_SCHEMA))
