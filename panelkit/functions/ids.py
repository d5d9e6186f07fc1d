"""Document ids. Every kind depends on the state, country and date alone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelkit.columns import PANEL_KEY

# The widths that a document id can have, in bits, and the type of each.
ID_TYPES = {32: "bigint", 64: "bigint", 128: "string"}
DEFAULT_ID_BITS = 64


def export_id() -> Column:
    """The 32-bit Murmur3 id that CSV exports carry. It may repeat."""
    return F.hash(*PANEL_KEY)


def document_id(bits: int = DEFAULT_ID_BITS) -> Column:
    """The id that keys a document store.

    Ids start to repeat at about ``2 ** (bits / 2)`` documents. So 32 bits only serve an existing
    index that is keyed by the export's id, and past a billion documents it takes 128.
    """
    ids = {
        32: export_id(),
        64: F.xxhash64(*PANEL_KEY),
        128: F.md5(F.to_json(F.struct(*PANEL_KEY))),
    }
    return ids[bits].cast(ID_TYPES[bits])
