"""Declared schemas of the crash tables and by-name binding.

Every table is bound by column name, never by position, and each column gets
the declared type. Placeholder labels such as ``NA`` or ``UNKNOWN`` stay
ordinary strings: analyses differ in which ones they exclude, so nothing is
turned into NULL on load.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_L, _I, _S, _D, _TS = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CRASH_UNITS = _struct(
    ("CRASH_ID", _L), ("UNIT_NBR", _I), ("UNIT_DESC_ID", _S), ("VEH_PARKED_FL", _S),
    ("VEH_HNR_FL", _S), ("VEH_LIC_STATE_ID", _S), ("VIN", _S), ("VEH_MOD_YEAR", _I),
    ("VEH_COLOR_ID", _S), ("VEH_MAKE_ID", _S), ("VEH_MOD_ID", _S), ("VEH_BODY_STYL_ID", _S),
    ("VEH_DMAG_SCL_1_ID", _S), ("VEH_DMAG_SCL_2_ID", _S), ("FIN_RESP_TYPE_ID", _S),
    ("CONTRIB_FACTR_1_ID", _S), ("TOT_INJRY_CNT", _I), ("DEATH_CNT", _I),
    ("CRASH_TS", _TS), ("LOAD_TS", _TS),
)

CRASH_PERSONS = _struct(
    ("CRASH_ID", _L), ("UNIT_NBR", _I), ("PRSN_NBR", _I), ("PRSN_TYPE_ID", _S),
    ("PRSN_INJRY_SEV_ID", _S), ("PRSN_AGE", _I), ("PRSN_ETHNICITY_ID", _S), ("PRSN_GNDR_ID", _S),
    ("PRSN_AIRBAG_ID", _S), ("PRSN_HELMET_ID", _S), ("PRSN_REST_ID", _S), ("PRSN_ALC_RSLT_ID", _S),
    ("PRSN_BAC_TEST_RSLT", _D), ("PRSN_DRG_RSLT_ID", _S), ("DRVR_LIC_TYPE_ID", _S),
    ("DRVR_LIC_STATE_ID", _S), ("DRVR_LIC_CLS_ID", _S), ("DRVR_ZIP", _S),
    ("INCAP_INJRY_CNT", _I), ("TOT_INJRY_CNT", _I), ("DEATH_CNT", _I), ("LOAD_TS", _TS),
)

UNIT_CHARGES = _struct(
    ("CRASH_ID", _L), ("UNIT_NBR", _I), ("PRSN_NBR", _I), ("CHARGE", _S),
    ("CITATION_NBR", _S), ("LOAD_TS", _TS),
)

CRASH_DAMAGES = _struct(("CRASH_ID", _L), ("DAMAGED_PROPERTY", _S), ("LOAD_TS", _TS))

DRIVER_ENDORSEMENTS = _struct(("CRASH_ID", _L), ("UNIT_NBR", _I), ("DRVR_LIC_ENDORS_ID", _S))

DRIVER_RESTRICTIONS = _struct(("CRASH_ID", _L), ("UNIT_NBR", _I), ("DRVR_LIC_RESTRIC_ID", _S))

# Table name -> declared schema, in delivery order.
SCHEMAS: dict[str, T.StructType] = {
    "crash_units": CRASH_UNITS,
    "crash_persons": CRASH_PERSONS,
    "unit_charges": UNIT_CHARGES,
    "crash_damages": CRASH_DAMAGES,
    "driver_endorsements": DRIVER_ENDORSEMENTS,
    "driver_restrictions": DRIVER_RESTRICTIONS,
}

UNIT_KEY = ["CRASH_ID", "UNIT_NBR"]


class MissingColumnError(ValueError):
    """A table lacks a column that a job needs, or delivers it with another type."""

    def __init__(self, table: str, column: str, detail: str = "is missing"):
        super().__init__(f"table {table}: column {column} {detail}")
        self.table = table
        self.column = column


def schema_of(table: str) -> T.StructType:
    try:
        return SCHEMAS[table]
    except KeyError:
        raise ValueError(f"unknown table {table!r}; known: {', '.join(SCHEMAS)}") from None


def text_columns(table: str) -> list[str]:
    """Names of the string columns of a table, in declared order."""
    return [f.name for f in schema_of(table).fields if isinstance(f.dataType, T.StringType)]


def conform(df: DataFrame, table: str, columns: Iterable[str] | None = None,
            strict_types: bool = False) -> DataFrame:
    """Select ``columns`` (default: all declared) by name with their declared types.

    Raises MissingColumnError naming the table and column when one is absent.
    With ``strict_types`` a column delivered with another type is an error too;
    otherwise it is cast (``try_cast``, so a bad value becomes NULL, never an error).
    """
    declared = schema_of(table)
    wanted = list(columns) if columns is not None else declared.fieldNames()
    present = {f.name: f.dataType for f in df.schema.fields}
    out: list[Column] = []
    for name in wanted:
        if name not in declared.fieldNames():
            raise ValueError(f"table {table}: {name} is not a declared column")
        want = declared[name].dataType
        if name not in present:
            raise MissingColumnError(table, name)
        have = present[name]
        if have == want:
            out.append(F.col(name))
        elif strict_types:
            raise MissingColumnError(table, name, f"has type {have.simpleString()}, "
                                                  f"declared {want.simpleString()}")
        else:
            out.append(F.col(name).try_cast(want).alias(name))
    return df.select(*out)
