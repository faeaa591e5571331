"""Definitions of the two source feeds that every branch delivers."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column

from tillhouse.functions.money import parse_money, to_cents


@dataclass(frozen=True, eq=False)
class Feed:
    """A feed's storage location, file formats and schema."""

    name: str
    folder: str
    file_stem: str
    extension: str
    master_file: str
    formats: tuple[str, ...]
    columns: Mapping[str, str]
    position_column: str
    date_column: str
    amount_column: str
    read_amount: Callable[[str], Column]

    @property
    def day_key(self) -> list[str]:
        """The key columns of a branch's business day, the unit that a merge replaces."""
        return ["filial", self.date_column]

    @property
    def amount(self) -> Column:
        """A row's revenue as a decimal."""
        return self.read_amount(self.amount_column)

    def undeclared(self) -> "Feed":
        """Return a copy of the feed that infers all source column types, for exports with an unknown schema."""
        return replace(self, columns={"filial": "string"})


# A workbook with one row per line item. Types of undeclared columns are inferred from their cells.
DETAIL = Feed(
    name="detail",
    folder="venda_detalhado",
    file_stem="venda_detalhada",
    extension="xlsx",
    master_file="master_vendas_detalhada.parquet",
    formats=("ooxml", "biff"),
    columns={
        "data": "string",
        "n_venda": "bigint",
        "c_digo": "string",
        "descri_o": "string",
        "grupo": "string",
        "qtd": "double",
        "desconto_r": "double",
        "valor_r": "double",
        "forma_pgto": "string",
        "pago": "boolean",
        "observa_o": "string",
        "canal": "string",
        "filial": "string",
    },
    position_column="row_no",
    date_column="data",
    amount_column="valor_r",
    read_amount=to_cents,
)

# A PDF report with one line per sale. Values are kept as strings, exactly as printed.
SELLER = Feed(
    name="seller",
    folder="venda_vendedores",
    file_stem="venda_vendedores",
    extension="pdf",
    master_file="master_venda_vendedores.parquet",
    formats=("pdf",),
    columns={
        "vendedor": "string",
        "cliente": "string",
        "tipo_venda": "string",
        "data_venda": "string",
        "numero_venda": "string",
        "valor_total": "string",
        "comissao_vendedor": "string",
        "comissao_supervisor": "string",
        "filial": "string",
    },
    position_column="sale_no",
    date_column="data_venda",
    amount_column="valor_total",
    read_amount=parse_money,
)

FEEDS = (DETAIL, SELLER)
