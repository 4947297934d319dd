"""A small, valid release of fictional places and its expected directory rows."""

from collections.abc import Iterable, Mapping
from pathlib import Path

from postalmanac.layouts import RELEASE_TABLES, LAYOUTS

RELEASE_LINES = {
    "log_localidade": [
        "14@PA@Sítio Fundo@00700014@0@P@11@@",  # Dropped: only its grandparent has a municipality code.
        "11@PA@Vila do Cais@00700011@0@D@10@Vl do Cais@",
        "10@PA@Porto Manhã@@1@M@@Pto Manhã@150010",
        "12@GO@Três Ipês@00800000@0@M@@@520012",
        "13@GO@Campo Sem Número@00900000@0@M@@@",
    ],
    "log_bairro": ["20@PA@10@Ribeira@", "21@GO@12@Centro@Ctr"],
    "log_logradouro": [
        "30@PA@10@20@@das Garças@lado par@00700030@Avenida@S@Av das Garças",
        '31@GO@12@21@20@Setor "B" \\ Quadra 7@@00800031@Quadra@N@',
    ],
    "log_cpc": [
        "40@PA@11@Colônia de Pesca@Trapiche Velho, s/n, fundos@00700040",
        "41@GO@12@NULL@Estrada do Moinho@00800041",
    ],
    "log_grande_usuario": [
        "50@PA@11@20@30@Hospital Maré@Avenida das Garças ,\xa0200@00700050@",
        "51@GO@12@21@@Fórum@Praça Um,@00800051@",
    ],
    "log_unid_oper": [
        "60@PA@10@20@30@Agência Ribeira@, 12@00700060@S@Ag Ribeira",
        "61@GO@13@21@@Posto Campo@Rua Única, 1@00900061@N@",
    ],
    "log_faixa_uf": ["PA@00700000@00799999", "GO@00800000@00999999"],
    "log_faixa_localidade": ["10@00700000@00700999@T", "10@00700000@00700099@C"],
    "log_faixa_bairro": ["20@00700030@00700039"],
    "log_faixa_cpc": ["40@000001@000120"],
    "log_faixa_uop": ["60@1@300"],
    "log_num_sec": ["30@2@998@P"],
    "log_var_loc": ["10@1@Manhã"],
    "log_var_log": ["30@1@Rua@da Praia"],
    "ect_pais": ["XA@XAN@Xanadu@Xanadu@Xanadou@"],
}

_PORT_MUNICIPALITY = ("Porto Manhã", 150010, "PA")
_INLAND_MUNICIPALITY = ("Três Ipês", 520012, "GO")

EXPECTED_DIRECTORY = [
    ("00700011", None, None, "Vila do Cais", *_PORT_MUNICIPALITY, None),
    ("00700030", "Avenida das Garças", None, "Ribeira", *_PORT_MUNICIPALITY, None),
    (
        "00700040",
        "Trapiche Velho",
        "s/n, fundos",
        None,
        *_PORT_MUNICIPALITY,
        "Colônia de Pesca",
    ),
    (
        "00700050",
        "Avenida das Garças",
        "200",
        "Ribeira",
        *_PORT_MUNICIPALITY,
        "Hospital Maré",
    ),
    ("00700060", "", "12", "Ribeira", *_PORT_MUNICIPALITY, "Agência Ribeira"),
    ("00800000", None, None, None, *_INLAND_MUNICIPALITY, None),
    ("00800031", 'Setor "B" \\ Quadra 7', None, "Centro", *_INLAND_MUNICIPALITY, None),
    ("00800041", "Estrada do Moinho", None, None, *_INLAND_MUNICIPALITY, "NULL"),
    ("00800051", "Praça Um", "", "Centro", *_INLAND_MUNICIPALITY, "Fórum"),
]

NEW_STREET = {"log_logradouro": ["32@PA@10@20@@Nova@@00700032@Rua@S@"]}


def write_release(
    release_dir: Path, extra_lines: Mapping[str, Iterable[str]] | None = None
) -> Path:
    """Write the release files, appending any ``extra_lines``. Files have no trailing newline."""
    release_dir.mkdir(parents=True)
    for table in RELEASE_TABLES:
        lines = [*RELEASE_LINES.get(table, []), *(extra_lines or {}).get(table, [])]
        pattern = LAYOUTS[table].file_pattern
        lines_by_state = (
            {"PA": lines[:1], "GO": lines[1:]} if "*" in pattern else {"": lines}
        )
        for state, state_lines in lines_by_state.items():
            (release_dir / pattern.replace("*", state)).write_bytes(
                "\r\n".join(state_lines).encode("latin-1")
            )
    return release_dir
