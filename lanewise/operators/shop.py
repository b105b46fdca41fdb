"""The five order tables with typed columns, either uncleaned or fully cleaned."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from lanewise.functions import cells
from lanewise.operators.cleaning import clean_table
from lanewise.runtime import materialize, run_concurrently

PRODUCT_DIMENSION_COLUMNS = (
    "product_length_cm",
    "product_width_cm",
    "product_height_cm",
)

# Parsers for the columns used by the order jobs, applied when cleaning is skipped.
_RAW_COLUMN_PARSERS = {
    **dict.fromkeys(
        ("order_id", "order_item_id", "product_id", "seller_id", "customer_id"),
        cells.text,
    ),
    **dict.fromkeys(
        ("customer_zip_code_prefix", "seller_zip_code_prefix"), cells.postal_prefix
    ),
    **dict.fromkeys(("freight_value", *PRODUCT_DIMENSION_COLUMNS), cells.number),
    "order_purchase_timestamp": cells.timestamp,
}


def read_as_written(table: DataFrame) -> DataFrame:
    """Parse the columns of a raw export, preserving duplicate rows and the case and padding of ids."""
    columns = [name for name in table.columns if name in _RAW_COLUMN_PARSERS]
    return table.withColumns(
        {name: _RAW_COLUMN_PARSERS[name](name) for name in columns}
    )


class Shop(NamedTuple):
    """The order tables of one shop. Operators expect typed tables from ``as_written`` or ``cleaned``."""

    order_items: DataFrame
    shop_orders: DataFrame
    shop_customers: DataFrame
    sellers: DataFrame
    products: DataFrame

    def as_written(self) -> Shop:
        return Shop(*map(read_as_written, self))

    def cleaned(self) -> Shop:
        """Clean and materialize the tables, since cleaning is expensive and joins scan them more than once."""
        return Shop(
            *run_concurrently(
                self.products.sparkSession,
                *(partial(_clean_and_materialize, table) for table in self),
            )
        )


def _clean_and_materialize(table: DataFrame) -> DataFrame:
    columns = [
        name
        for name in table.columns
        if name in _RAW_COLUMN_PARSERS or name == "order_status"
    ]
    return materialize(clean_table(table).select(*columns))
