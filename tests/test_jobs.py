"""The command line runner writes query outputs and resumes streams."""

from shopstream import jobs
from tests.builders import  user, write_shop, write_table


def test_runner_resumes_a_stream(spark, tmp_path):
    src = write_shop(tmp_path / "t", user_changes=[user(1, "1", "a@x")])
    args = ["user_directory_stream", "--stream", "--tables", str(src), "--out", str(tmp_path / "users"),
            "--checkpoint", str(tmp_path / "ckpt")]
    jobs.main(args)
    write_table(src, "user_changes", [user(2, "2", "b@x"), user(3, "1", tombstone=True)], "user_changes-0002.parquet")
    jobs.main(args)
    from shopstream.streaming.tables import current_user_table
    assert [r["ID"] for r in current_user_table(spark, str(tmp_path / "users")).collect()] == ["2"]
