"""Session settings for writing the lake to an object store.

Credentials never appear in code or data: the settings name a credentials
provider, which reads them from the environment, instance metadata or a
profile on each executor. Pass the result to ``build_session(extra=...)`` or
``spark-submit --conf``.
"""

from __future__ import annotations

# The AWS SDK v2 provider chain used by hadoop-aws 3.4: environment, profile, then instance metadata.
DEFAULT_S3A_PROVIDER = "software.amazon.awssdk.auth.credentials.DefaultCredentialsProvider"


def s3a_settings(
    provider: str = DEFAULT_S3A_PROVIDER,
    endpoint: str | None = None,
    path_style: bool = False,
) -> dict[str, str]:
    """Hadoop settings for ``s3a://`` roots, with credentials left to ``provider``."""
    settings = {
        "spark.hadoop.fs.s3a.aws.credentials.provider": provider,
        "spark.hadoop.fs.s3a.path.style.access": str(path_style).lower(),
        "spark.hadoop.fs.s3a.fast.upload": "true",
    }
    if endpoint:
        settings["spark.hadoop.fs.s3a.endpoint"] = endpoint
    return settings
