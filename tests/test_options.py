import pytest
from postalmanac.layouts import LAYOUTS, STREETS


def test_layouts_are_in_dependency_order():
    order = list(LAYOUTS)
    references = [
        (table, target)
        for table, layout in LAYOUTS.items()
        for target in layout.references.values()
    ]
    assert len(references) == 20
    assert all(
        order.index(target) <= order.index(table) for table, target in references
    )


def test_file_pattern_requires_full_case_sensitive_match():
    names = ["LOG_LOGRADOURO_PA.TXT", "LOG_LOGRADOURO_.TXT", "LOG_LOGRADOURO.TXT"]
    names += ["log_logradouro_pa.txt", "LOG_LOGRADOURO_PA.TXT.bak"]
    assert list(filter(LAYOUTS[STREETS].owns_file, names)) == names[:2]
