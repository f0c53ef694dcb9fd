"""Cell-table reshapes against independent DuckDB queries."""

import pytest

import tessella.plans.sheets as sheets

CHECKED = ["area_flow_blocks", "area_blocks_hierarchy_check", "area_values_usd", "sheet_catalog", "sheet_images",
           "labelled_year_rows", "labelled_cells_long", "value_reliability_pairs", "ranked_destinations",
           "year_header_detection"]


def test_label_slugs(spark, sf001):
    rows = sheets.label_slugs(spark, sf001).collect()
    assert len({(r["kind"], r["original"]) for r in rows}) == len(rows)
    slugs = {r["original"].strip(): r["slug"] for r in rows}
    expected = {"2016 (CV)": "tab_2016_cv", "Cuadro 1": "cuadro_1", "Notas": "notas", "Tab 2018": "tab_2018",
                "Arte áudio": "arte_audio", "Cinema comercio patrimônio": "cinema_comercio_patrimonio",
                "Comercio festa ação": "comercio_festa_acao", "Edicao artesanato produção": "edicao_artesanato_producao"}
    assert {name: slugs.get(name) for name in expected} == expected
