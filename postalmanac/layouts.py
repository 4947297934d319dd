"""The tables of the postal directory: their columns in file order and the rules they declare.

Everything else (reading, checking, table definitions in a database) is derived from here.
"""

from dataclasses import dataclass
from fnmatch import fnmatchcase

from pyspark.sql.types import LongType, StringType, StructField, StructType


@dataclass(frozen=True)
class Field:
    """A column. It holds text if it has a ``length`` or a ``domain``, and integers otherwise."""

    name: str
    comment: str
    length: int | None = None
    domain: tuple[str, ...] = ()
    key: bool = False
    required: bool = False
    references: str | None = None

    @property
    def is_integer(self) -> bool:
        return self.length is None and not self.domain

    @property
    def nullable(self) -> bool:
        return not (self.key or self.required)


@dataclass(frozen=True)
class TableLayout:
    """A table, and the name pattern of the files that a release delivers it in."""

    name: str
    file_pattern: str | None
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def id_column(self) -> str:
        """The first column; references to this table point at it."""
        return self.fields[0].name

    @property
    def key(self) -> list[str]:
        return [field.name for field in self.fields if field.key]

    @property
    def references(self) -> dict[str, str]:
        """The table that each referring column points at."""
        return {
            field.name: field.references for field in self.fields if field.references
        }

    @property
    def schema(self) -> StructType:
        """All columns are nullable here, since rows are read before they are checked."""
        return StructType(
            [
                StructField(
                    field.name,
                    LongType() if field.is_integer else StringType(),
                    metadata={"comment": field.comment},
                )
                for field in self.fields
            ]
        )

    def owns_file(self, file_name: str) -> bool:
        return self.file_pattern is not None and fnmatchcase(
            file_name, self.file_pattern
        )


LOCALITIES = "log_localidade"
DISTRICTS = "log_bairro"
STREETS = "log_logradouro"
COMMUNITY_BOXES = "log_cpc"
LARGE_USERS = "log_grande_usuario"
OPERATIONAL_UNITS = "log_unid_oper"
STATE_RANGES = "log_faixa_uf"
LOCALITY_RANGES = "log_faixa_localidade"
DISTRICT_RANGES = "log_faixa_bairro"
COMMUNITY_BOX_RANGES = "log_faixa_cpc"
UNIT_BOX_RANGES = "log_faixa_uop"
SECTIONS = "log_num_sec"
LOCALITY_NAMES = "log_var_loc"
DISTRICT_NAMES = "log_var_bai"
STREET_NAMES = "log_var_log"
COUNTRIES = "ect_pais"
UNIFIED = "cep_unificado"


def _layout(name: str, file_pattern: str | None, *fields: Field) -> TableLayout:
    return TableLayout(name, file_pattern, fields)


_STATE = Field("ufe_sg", "state", 2, required=True)
_LOCALITY = Field("loc_nu", "locality", required=True, references=LOCALITIES)
_DISTRICT = Field("bai_nu", "district", required=True, references=DISTRICTS)
_STREET = Field(
    "log_nu", "street, where the locality is coded by street", references=STREETS
)
_CODE = Field("cep", "postal code", 8, required=True)

# The delivery format of the directory: file names, column names, lengths and coded values.
# A table stands after every other table that it refers to.
_ALL_LAYOUTS = (
    _layout(
        LOCALITIES,
        "LOG_LOCALIDADE.TXT",
        Field("loc_nu", "locality id", key=True),
        _STATE,
        Field("loc_no", "name", 72, required=True),
        Field("cep", "postal code for the whole place", 8),
        Field(
            "loc_in_sit",
            "0 not coded by street, 1 coded, 2 inside a coded place, 3 in transition",
            domain=("0", "1", "2", "3"),
            required=True,
        ),
        Field(
            "loc_in_tipo_loc",
            "D subdivision, M municipality, P village",
            domain=("D", "M", "P"),
            required=True,
        ),
        Field("loc_nu_sub", "parent locality", references=LOCALITIES),
        Field("loc_no_abrev", "short name", 36),
        Field("mun_nu", "municipality code"),
    ),
    _layout(
        DISTRICTS,
        "LOG_BAIRRO.TXT",
        Field("bai_nu", "district id", key=True),
        _STATE,
        _LOCALITY,
        Field("bai_no", "name", 72, required=True),
        Field("bai_no_abrev", "short name", 36),
    ),
    _layout(
        STREETS,
        "LOG_LOGRADOURO_*.TXT",
        Field("log_nu", "id of the street section", key=True),
        _STATE,
        _LOCALITY,
        Field(
            "bai_nu_ini",
            "district where it starts",
            required=True,
            references=DISTRICTS,
        ),
        Field("bai_nu_fim", "district where it ends", references=DISTRICTS),
        Field("log_no", "name", 100, required=True),
        Field("log_complemento", "note", 100),
        _CODE,
        Field("tlo_tx", "street type", 36, required=True),
        Field("log_sta_tlo", "S if the type is shown before the name", 1),
        Field("log_no_abrev", "short name", 36),
    ),
    _layout(
        COMMUNITY_BOXES,
        "LOG_CPC.TXT",
        Field("cpc_nu", "id of the community mailbox site", key=True),
        _STATE,
        _LOCALITY,
        Field("cpc_no", "name", 72, required=True),
        Field("cpc_endereco", "address", 100, required=True),
        _CODE,
    ),
    _layout(
        LARGE_USERS,
        "LOG_GRANDE_USUARIO.TXT",
        Field("gru_nu", "id of the large user", key=True),
        _STATE,
        _LOCALITY,
        _DISTRICT,
        _STREET,
        Field("gru_no", "name", 72, required=True),
        Field("gru_endereco", "address", 100, required=True),
        _CODE,
        Field("gru_no_abrev", "short name", 36),
    ),
    _layout(
        OPERATIONAL_UNITS,
        "LOG_UNID_OPER.TXT",
        Field("uop_nu", "id of the operational unit", key=True),
        _STATE,
        _LOCALITY,
        _DISTRICT,
        _STREET,
        Field("uop_no", "name", 100, required=True),
        Field("uop_endereco", "address", 100, required=True),
        _CODE,
        Field("uop_in_cp", "S if it has mailboxes", 1),
        Field("uop_no_abrev", "short name", 36),
    ),
    _layout(
        STATE_RANGES,
        "LOG_FAIXA_UF.TXT",
        Field("ufe_sg", "state", 2, key=True),
        Field("ufe_cep_ini", "first postal code", 8, key=True),
        Field("ufe_cep_fim", "last postal code", 8, required=True),
    ),
    _layout(
        LOCALITY_RANGES,
        "LOG_FAIXA_LOCALIDADE.TXT",
        Field("loc_nu", "locality", key=True, references=LOCALITIES),
        Field("loc_cep_ini", "first postal code", 8, key=True),
        Field("loc_cep_fim", "last postal code", 8),
        Field(
            "loc_tipo_faixa",
            "T whole municipality, C urban seat",
            domain=("T", "C"),
            key=True,
        ),
    ),
    _layout(
        DISTRICT_RANGES,
        "LOG_FAIXA_BAIRRO.TXT",
        Field("bai_nu", "district", key=True, references=DISTRICTS),
        Field("fcb_cep_ini", "first postal code", 8, key=True),
        Field("fcb_cep_fim", "last postal code", 8, required=True),
    ),
    _layout(
        COMMUNITY_BOX_RANGES,
        "LOG_FAIXA_CPC.TXT",
        Field("cpc_nu", "community mailbox site", key=True, references=COMMUNITY_BOXES),
        Field("cpc_inicial", "first box number", 6, key=True),
        Field("cpc_final", "last box number", 6, key=True),
    ),
    _layout(
        UNIT_BOX_RANGES,
        "LOG_FAIXA_UOP.TXT",
        Field("upo_nu", "operational unit", key=True, references=OPERATIONAL_UNITS),
        Field("fnc_inicial", "first box number", key=True),
        Field("fnc_final", "last box number", required=True),
    ),
    _layout(
        SECTIONS,
        "LOG_NUM_SEC.TXT",
        Field("log_nu", "street section", key=True, references=STREETS),
        Field("sec_nu_ini", "first house number", 10),
        Field("sec_nu_fim", "last house number", 10),
        Field(
            "sec_in_lado",
            "A both sides, P even, I odd, D right, E left",
            domain=("A", "P", "I", "D", "E"),
        ),
    ),
    _layout(
        LOCALITY_NAMES,
        "LOG_VAR_LOC.TXT",
        Field("loc_nu", "locality", key=True, references=LOCALITIES),
        Field("val_nu", "number of the other name", key=True),
        Field("val_tx", "other name", 72, required=True),
    ),
    _layout(
        DISTRICT_NAMES,
        "LOG_VAR_BAI.TXT",
        Field("bai_nu", "district", key=True, references=DISTRICTS),
        Field("vdb_nu", "number of the other name", key=True),
        Field("vdb_tx", "other name", 72, required=True),
    ),
    _layout(
        STREET_NAMES,
        "LOG_VAR_LOG.TXT",
        Field("log_nu", "street section", key=True, references=STREETS),
        Field("vlo_nu", "number of the other name", key=True),
        Field("tlo_tx", "street type of the other name", 36),
        Field("vlo_tx", "other name", 150),
    ),
    _layout(
        COUNTRIES,
        "ECT_PAIS.TXT",
        Field("pai_sg", "two-letter country code", 2, key=True),
        Field("pai_sg_alternativa", "three-letter country code", 3),
        Field("pai_no_portugues", "name in Portuguese", 72),
        Field("pai_no_ingles", "name in English", 72),
        Field("pai_no_frances", "name in French", 72),
        Field("pai_abreviatura", "short name", 36),
    ),
    _layout(
        UNIFIED,
        None,
        Field("cep", "postal code", 8, key=True),
        Field("logradouro", "street", 100),
        Field("complemento", "number and extras", 100),
        Field("bairro", "district", 72),
        Field("municipio", "municipality", 72, required=True),
        Field("municipio_cod_ibge", "municipality code", required=True),
        Field("uf", "state", 2, required=True),
        Field("nome", "name of the addressee", 100),
    ),
)

LAYOUTS = {layout.name: layout for layout in _ALL_LAYOUTS}

RELEASE_TABLES = tuple(layout.name for layout in _ALL_LAYOUTS if layout.file_pattern)
"""The 16 tables that a release has files for."""

POSTAL_CODE_TABLES = tuple(
    name for name in RELEASE_TABLES if "cep" in LAYOUTS[name].columns
)
"""The delivered tables that hand out postal codes."""


def resolve_table_dependencies(tables: tuple[str, ...]) -> tuple[str, ...]:
    """The given tables and all that they refer to, directly or not, parents first."""
    wanted = set(tables).union(*(LAYOUTS[name].references.values() for name in tables))
    ordered = tuple(name for name in LAYOUTS if name in wanted)
    return ordered if wanted == set(tables) else resolve_table_dependencies(ordered)


SOURCE_TABLES = resolve_table_dependencies(POSTAL_CODE_TABLES)
"""The six tables that the unified table is made from."""

UNIFIED_COLUMNS = tuple(LAYOUTS[UNIFIED].columns)
ADDRESS_COLUMNS = UNIFIED_COLUMNS[1:]
"""What the directory says about a postal code."""
