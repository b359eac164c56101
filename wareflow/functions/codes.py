"""Labels of the feeds' codes, in one dictionary."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CODES = {
    "payment_type": {"1101": "Alipay", "1102": "WeChat Pay", "1103": "UnionPay"},
    "activity_type": {"3101": "spend and save", "3102": "buy several at a discount", "3103": "discount"},
    "coupon_type": {"3201": "spend and save", "3202": "buy several at a discount", "3203": "cash"},
    "usage_range": {"3301": "category", "3302": "brand", "3303": "single SKU"},
    # 72003, a withdrawn type, has no label.
    "courier_type": {"72001": "收货", "72002": "发货"},
    "waybill_status": {"60010": "placed", "60020": "paid", "60030": "picked up", "60040": "picked up",
                       "60050": "dispatched", "60060": "transferred", "60070": "delivered",
                       "60080": "signed", "60999": "cancelled"},
}


def decode(df: DataFrame, columns: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Adds a label for several code columns at once.

    ``columns`` maps each new column to its code column and that code's group
    in ``CODES``.  Unknown codes and NULL have no label.
    """
    labels = {group: F.create_map(*[F.lit(x) for pair in CODES[group].items() for x in pair])
              for _, group in columns.values()}
    return df.withColumns({name: F.try_element_at(labels[group], F.col(code).cast("string"))
                           for name, (code, group) in columns.items()})
