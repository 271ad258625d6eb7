from kinmer.__main__ import build_parser, find_jobs
from kinmer.llm.__main__ import JOB_MODULES


def test_every_corpus_job_is_a_subcommand():
    jobs = find_jobs(JOB_MODULES)
    parser = build_parser(jobs)
    assert all(parser.parse_args([name, "data"]).job == name for name in jobs)
    assert (
        parser.parse_args(
            ["perplexity_filter", "data", "--keep-quantile", "0.7"]
        ).keep_quantile
        == 0.7
    )
