"""Reading of CSV records with odd text and with damage."""

from tidemark.sources.staging import load_csv_delivery

# Made-up records: blanks, quotes and line breaks in text, then four kinds of damage.
GOOD = ['1," O""Neil, Ann ",,Lyon,"","x\ny",é', '2,Bo,"",  ,,a@b.c,1']
BAD = ["x,Bo,L,C,D,E,F", "3,Bo,L,C,D,E", "4,Bo,L,C,D,E,F,G", "99999999999999999999,B,L,C,D,E,F"]


def test_records_are_loaded_or_set_aside(spark, tmp_path):
    for i, records in enumerate((GOOD + BAD[:2], BAD[2:])):
        (tmp_path / f"{i}.csv").write_text("\n".join(records) + "\n", encoding="utf-8")
    loaded, malformed = load_csv_delivery(spark, str(tmp_path), "franchise")
    assert sorted(tuple(r) for r in loaded.collect()) == [
        (1, ' O"Neil, Ann ', None, "Lyon", "", "x\ny", "é"), (2, "Bo", "", "  ", None, "a@b.c", "1")]
    assert sorted(r.malformed for r in malformed.collect()) == sorted(BAD)
