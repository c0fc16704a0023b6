import json
import os
from docket.sources import images, name_map, result_files


def test_name_map_json_round_trip(spark, scratch):
    pairs = spark.createDataFrame([("a b.jpg", "1.jpg"), ("c.png", "2.png"), ('{"quoted", name}.jpg', "3.jpg"), ("line\nbreak,}.png", "4.png")],
                                  "original_name string, unique_name string")
    path = os.path.join(scratch, "map")
    name_map.write_name_map_json(pairs, path)
    assert sorted(map(tuple, name_map.read_name_map_json_lines(spark, path).collect())) == sorted(map(tuple, pairs.collect()))
    text = "".join(open(os.path.join(path, x)).read() for x in sorted(os.listdir(path)) if x.startswith("part-"))
    assert json.loads(text) == {r.original_name: r.unique_name for r in pairs.collect()}
    whole = os.path.join(scratch, "mapping.json")
    with open(whole, "w") as handle:
        handle.write(text)
    back = name_map.read_name_map_json(spark, whole)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, pairs.collect()))


def test_result_files_folder_scan(spark, scratch):
    folder = os.path.join(scratch, "results")
    os.makedirs(folder)
    bodies = {"d1.json": {"extractedFields": ["total weight"], "total weight": {"success": True}},
              "d2.json": {"extractedFields": []}}
    for name, body in bodies.items():
        with open(os.path.join(folder, name), "w") as handle:
            json.dump(body, handle, indent=2)
    got = {r.file_name: json.loads(r.body) for r in result_files.scan_result_files(spark, folder).collect()}
    assert got == bodies


def test_image_folder_scan(spark, scratch):
    folder = os.path.join(scratch, "images")
    os.makedirs(folder)
    # Made-up image bytes: only the JPEG signature is real.
    for name, data in [("a.jpg", b"\xff\xd8\xff\xe0abc"), ("b.png", b"\x89PNG\r\n\x1a\nxyz"), ("c.doc", b"no")]:
        with open(os.path.join(folder, name), "wb") as handle:
            handle.write(data)
    got = {r.unique_name: bytes(r.content) for r in images.scan_images(spark, folder).collect()}
    assert got == {"a.jpg": b"\xff\xd8\xff\xe0abc", "b.png": b"\x89PNG\r\n\x1a\nxyz"}


from hypothesis import given, settings
from hypothesis import strategies as st

_TEXT = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list(' ,"\n\r\tab\u00e9\U0001F600#;\'')), max_size=12))


@settings(max_examples=4, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list(" \t\r\n\x0b\x0c\x1c\x1f\x85\xa0\u2028\u3000ab")), max_size=10),
                min_size=1, max_size=40))
def test_clean_text_matches_python_strip(spark, texts):
    from docket.functions.text import clean_text
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for t, got in zip(texts, [r.c for r in df.select(clean_text("t").alias("c")).collect()]):
        assert got == t.strip().replace("\n", " ")


class RefusingTransport:
    """A made-up ticket service that refuses every post."""

    def post(self, key, doc_id, ticket):
        return 503


def test_tasks_begin_files_in_folders_of_their_own(scratch):
    from docket.sources.files import new_files
    folder = os.path.join(scratch, "results")
    with new_files(folder) as one, new_files(folder) as other:
        with one("a.json") as a, other("b.json") as b, other("deep/c.json") as c:
            a.write(b"1")
            b.write(b"2")
            c.write(b"3")
            begun = [name for name in os.listdir(folder) if name != "deep"]
            assert len(begun) == 2 and all(os.path.isdir(os.path.join(folder, name)) for name in begun)
    assert sorted(os.listdir(folder)) == ["a.json", "b.json", "deep"]
    assert [open(os.path.join(folder, name)).read() for name in ("a.json", "b.json", "deep/c.json")] == ["1", "2", "3"]
    with new_files(os.path.join(scratch, "none")):
        pass
    assert not os.path.exists(os.path.join(scratch, "none"))
