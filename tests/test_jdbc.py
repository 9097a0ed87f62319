"""The warehouse reader's settings; reading itself needs a database and is not run here."""

from playrec.sources import jdbc, schemas


def test_query_text_becomes_a_subquery():
    assert jdbc._source("fact_play") == "fact_play"
    assert jdbc._source(" SELECT * FROM fact_play WHERE ggr > 0; ") == \
        "(SELECT * FROM fact_play WHERE ggr > 0) warehouse_rows"
    assert jdbc._source("with x as (select 1) select * from x").startswith("(with x")


def test_declared_types_are_passed_to_the_reader():
    declared = jdbc._custom_schema(schemas.FACT_PLAY)
    assert "turnover DECIMAL(18,2)" in declared and "ggr DECIMAL(18,4)" in declared
    assert "loaded_at TIMESTAMP" in declared and declared.startswith("date_id BIGINT")


def test_connection_settings_come_from_the_environment(monkeypatch):
    # Made-up connection settings for the test.
    monkeypatch.setenv("PLAYREC_WAREHOUSE_URL", "jdbc:sqlserver://warehouse.example:1433")
    monkeypatch.setenv("PLAYREC_WAREHOUSE_USER", "reader")
    monkeypatch.setenv("PLAYREC_WAREHOUSE_PASSWORD", "not-a-real-password")
    options = jdbc.connection_from_env()
    assert options == {"url": "jdbc:sqlserver://warehouse.example:1433", "user": "reader",
                       "password": "not-a-real-password"}
