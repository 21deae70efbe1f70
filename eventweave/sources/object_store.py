"""S3-compatible object-store target for Parquet outputs.

The store is addressed as ``s3a://<bucket>/<prefix>``.  Connection
settings travel as per-write options, which Spark folds into the Hadoop
configuration of that read or write only, so two jobs in one session can
talk to different stores.  Settings:

* a custom endpoint, with path-style addressing (``bucket`` in the path,
  as self-hosted stores expect);
* encryption in transit following the endpoint's scheme (``https`` on,
  ``http`` off);
* credentials read from the environment of the process that builds the
  job, never written in code;
* the filesystem cache off, so these options are not shadowed by an
  earlier client for the same bucket.

An endpoint with the ``file`` scheme stands in for the store with a local
or shared folder laid out the same way, which is how the sinks are tested
where no store is reachable.  Reaching a real store needs the
``hadoop-aws`` connector matching the cluster's Hadoop on the classpath.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass
from urllib.parse import urlparse

# S3 bucket names: 3-63 characters of lower-case letters, digits, dots and
# hyphens, starting and ending with a letter or digit.
_BUCKET_NAME = re.compile(r"^[a-z0-9][a-z0-9.-]{1,61}[a-z0-9]$")


@dataclass(frozen=True)
class ObjectStore:
    """Where and how to reach an S3-compatible store."""

    endpoint: str
    bucket: str
    access_key_env: str = "AWS_ACCESS_KEY_ID"
    secret_key_env: str = "AWS_SECRET_ACCESS_KEY"
    session_token_env: str = "AWS_SESSION_TOKEN"

    def __post_init__(self) -> None:
        if not _BUCKET_NAME.match(self.bucket):
            raise ValueError(f"invalid bucket name: {self.bucket!r}")
        scheme = urlparse(self.endpoint).scheme
        if scheme not in ("http", "https", "file"):
            raise ValueError(f"unsupported endpoint scheme: {self.endpoint!r}")

    @property
    def is_file_store(self) -> bool:
        return urlparse(self.endpoint).scheme == "file"

    def uri(self, *parts: str) -> str:
        """URI of ``parts`` joined under the bucket."""
        path = "/".join(p.strip("/") for p in parts if p.strip("/"))
        if self.is_file_store:
            return f"{self.endpoint.rstrip('/')}/{self.bucket}/{path}"
        return f"s3a://{self.bucket}/{path}"

    def options(self) -> dict[str, str]:
        """Per-read/write Hadoop settings for this store."""
        if self.is_file_store:
            return {}
        access = os.environ.get(self.access_key_env)
        secret = os.environ.get(self.secret_key_env)
        if not access or not secret:
            raise RuntimeError(
                f"object-store credentials missing: set {self.access_key_env} "
                f"and {self.secret_key_env}"
            )
        opts = {
            "fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
            "fs.s3a.endpoint": self.endpoint,
            "fs.s3a.path.style.access": "true",
            "fs.s3a.connection.ssl.enabled": str(
                urlparse(self.endpoint).scheme == "https"
            ).lower(),
            "fs.s3a.access.key": access,
            "fs.s3a.secret.key": secret,
            "fs.s3a.impl.disable.cache": "true",
        }
        token = os.environ.get(self.session_token_env)
        if token:
            opts["fs.s3a.session.token"] = token
            opts["fs.s3a.aws.credentials.provider"] = (
                "org.apache.hadoop.fs.s3a.TemporaryAWSCredentialsProvider"
            )
        else:
            opts["fs.s3a.aws.credentials.provider"] = (
                "org.apache.hadoop.fs.s3a.SimpleAWSCredentialsProvider"
            )
        return opts
