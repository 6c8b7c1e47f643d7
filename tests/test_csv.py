import os
import tempfile

import pytest

from reviewstar.sources.landing import CASE_COLUMNS, read_case_csv, with_null_tokens

HEADER = ",".join(f"h{i}" for i in range(11))


def _write(text):
    folder = tempfile.mkdtemp(prefix="reviewstar-csv-")
    with open(os.path.join(folder, "cases.csv"), "w", encoding="utf-8") as f:
        f.write(text)
    return folder


def test_quoted_fields_keep_commas_quotes_newlines_and_spaces(spark):
    # Made-up case lines for the test.
    line = '"RV1","2016","A, B","  padded ","x","y","Upheld","Medical Necessity","41-50","Female","He said ""no""\nthen, left ñ"'
    rows = read_case_csv(spark, _write(HEADER + "\n" + line + "\n")).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.diagnosis_category == "A, B" and r.diagnosis_sub_category == "  padded "
    assert r.findings == 'He said "no"\nthen, left ñ'


def test_empty_fields_and_tokens(spark):
    line = 'RV2,,"",NULL,null,Null," ",a,b,c,d'
    df = with_null_tokens(read_case_csv(spark, _write(HEADER + "\n" + line + "\n")))
    r = df.first()
    assert (r.report_year, r.diagnosis_category, r.diagnosis_sub_category, r.treatment_category) == (None, None, None, None)
    assert (r.treatment_sub_category, r.determination) == ("Null", " ")
    assert df.columns == list(CASE_COLUMNS)


@pytest.mark.parametrize("line", ["RV3,2016,a", "RV3,2016,a,b,c,d,e,f,g,h,i,j"])
def test_wrong_field_count_fails(spark, line):
    with pytest.raises(Exception, match="MALFORMED"):
        read_case_csv(spark, _write(HEADER + "\n" + line + "\n")).collect()
