"""A folder of made-up CSV files, read file by file with its own types."""

from __future__ import annotations

from lendscope.sources.csv_folder import read_folder


def test_folder_of_files(spark, tmp_path):
    files = {
        "a.csv": 'x,note,y\n1,"a, ""b""",2.5\n\n2,NA,\n3, c \n',
        "in/b.csv": "x,note,y\ntrue,1,1\nFalse,2,2\n",
        "in/long.csv": "x,z\n1,2\n1,2,\n",
        "only-header.csv": "p,q\n",
        "empty.csv": "",
        "other.txt": "x\n1\n",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    folder = read_folder(spark, str(tmp_path))
    shapes = {r.file_path.rpartition("/")[2]: (r.accepted, r.data_rows, r.columns) for r in folder.files.collect()}
    assert shapes == {"a.csv": (True, 3, 3), "b.csv": (True, 2, 3), "long.csv": (False, None, 2), "only-header.csv": (True, 0, 2)}
    paths = {r.file_path.rpartition("/")[2]: r.file_path for r in folder.files.collect()}
    a = folder.table(paths["a.csv"])
    assert a.dtypes == [("x", "bigint"), ("note", "string"), ("y", "double")]
    assert sorted(map(tuple, a.collect())) == [(1, 'a, "b"', 2.5), (2, None, None), (3, " c ", None)]
    assert folder.table(paths["b.csv"]).dtypes == [("x", "boolean"), ("note", "bigint"), ("y", "bigint")]
