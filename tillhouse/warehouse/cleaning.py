"""Parse raw text into typed columns. Cleaning never adds or removes rows."""

from pyspark.sql import DataFrame

from tillhouse.functions.parsing import DEFAULT_RULES, ReadingRules
from tillhouse.schemas import (
    CATEGORY_COLUMN,
    ITEM_AMOUNT_COLUMNS,
    ORDER_TIMESTAMP_COLUMNS,
    PRODUCT_COUNT_COLUMNS,
    PRODUCT_SIZE_COLUMNS,
    RAW_COLUMNS,
)

TYPED_PARSERS = {
    **dict.fromkeys(ORDER_TIMESTAMP_COLUMNS, ReadingRules.time),
    **dict.fromkeys(ITEM_AMOUNT_COLUMNS + PRODUCT_SIZE_COLUMNS, ReadingRules.amount),
    **dict.fromkeys(PRODUCT_COUNT_COLUMNS, ReadingRules.count),
}
_COLUMN_PARSERS = {
    **{name: ReadingRules.text for columns in RAW_COLUMNS.values() for name in columns},
    CATEGORY_COLUMN: ReadingRules.label,
    **TYPED_PARSERS,
}


def clean_columns(raw_df: DataFrame, rules: ReadingRules = DEFAULT_RULES) -> DataFrame:
    """Parse every known shop column of a raw table or feed, in batch or streaming mode.

    A column name has the same meaning in every table, so parsers are selected by name. Other
    columns, such as a feed's message metadata, pass through unchanged.
    """
    return raw_df.selectExpr(
        *(
            (
                f"{_COLUMN_PARSERS[name](rules, name)} AS {name}"
                if name in _COLUMN_PARSERS
                else f"`{name}`"
            )
            for name in raw_df.columns
        )
    )
