"""Column layouts of the ERP's three spreadsheet exports."""

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Field:
    """One column of an export.

    If ``position`` is set (column A is 0), the field is read by position and ``header``, if any,
    is used only for validation. Otherwise the column is located by an exact header match.
    """

    name: str
    header: str | None = None
    position: int | None = None


@dataclass(frozen=True)
class Layout:
    """The sheet name and fields for one kind of export."""

    kind: str
    sheet: str
    fields: tuple[Field, ...]

    @property
    def by_position(self) -> bool:
        """Whether fields are read by position, as required for exports with duplicate headers."""
        return all(field.position is not None for field in self.fields)

    @property
    def columns(self) -> list[str]:
        """The names of the fields."""
        return [field.name for field in self.fields]

    def without_gaps(self) -> "Layout":
        """Return the layout with consecutive positions, for rows already pruned to its columns."""
        reindexed = (
            replace(field, position=index) for index, field in enumerate(self.fields)
        )
        return replace(self, fields=tuple(reindexed)) if self.by_position else self


# Sheet names, headers and column positions as the ERP writes them.
CONTACTS = Layout(
    "contacts",
    "RUBRICA CONTATTI",
    (
        Field("customer_code", "CLIENTE"),
        Field("customer_name", "RAGIONE SOCIALE 1"),
        Field("email", "EMAIL"),
    ),
)
SALES = Layout(
    "sales",
    "SPEDIZIONI E RESI CLIENTI DETTA",
    (
        Field("ship_year", "ANNO SPEDIZIONE", 0),
        Field("ship_type", "TIPO SPEDIZIONE", 1),
        Field("ship_date", "DATA SPEDIZIONE", 7),
        Field("customer_code", "CLIENTE", 10),
        Field("customer_name", "RAGIONE SOCIALE 1", 16),
        Field("item_code", "ARTICOLO", 19),
        Field("item_description", None, 22),
        Field("quantity", "QTA CONSEGNATA", 23),
        Field("amount", "IMPORTO CONSEGNATO", 25),
    ),
)
ORDERS = Layout(
    "orders",
    "ORDINI CLIENTI DETTAGLIO",
    (
        Field("order_year", "ANNO", 0),
        Field("order_no", "NUM.", 2),
        Field("order_date", "DATA CREAZIONE", 6),
        Field("customer_code", "CLIENTE", 7),
        Field("customer_name", "CLIENTE", 12),
        Field("item_code", "ARTICOLO", 13),
        Field("item_description", None, 20),
        Field("open_qty", "QTA INEVASA", 24),
        Field("open_amount", "IMPORTO INEVASO", 25),
    ),
)

# Listed in the order a run validates its inputs.
LAYOUTS = (CONTACTS, SALES, ORDERS)
KINDS = [layout.kind for layout in LAYOUTS]
