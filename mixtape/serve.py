"""Keep the streaming result collections current until the process is told to stop.

    python -m mixtape.serve <root> --option kafka.bootstrap.servers=broker:9092 --option subscribe=playlists

`<root>` is a folder that every executor can reach. It holds the collections and the
state of the service; started again with the same folder, the service goes on where it
stopped. SIGTERM or SIGINT ends it.
"""

from __future__ import annotations

import argparse
import signal
from threading import Event

from mixtape.session import build_session
from mixtape.sources.messages import read_message_stream
from mixtape.streaming.service import serve


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="mixtape.serve", description=__doc__.splitlines()[0])
    parser.add_argument("root", help="shared folder of the collections and the service's state")
    parser.add_argument("--format", default="kafka", help="format of the message source (default kafka)")
    parser.add_argument("--path", default=None, help="folder of a file source")
    parser.add_argument("--option", action="append", default=[], help="name=value for the message source; may be repeated")
    parser.add_argument("--every", default=None, help="time between batches, such as '1 minute' (default: none)")
    parser.add_argument("--master", default=None, help="Spark master for runs outside spark-submit")
    args = parser.parse_args(argv)
    stopped = Event()
    for number in (signal.SIGTERM, signal.SIGINT):
        signal.signal(number, lambda *_: stopped.set())
    spark = build_session("mixtape-serve", master=args.master)
    messages = read_message_stream(spark, args.format, dict(o.split("=", 1) for o in args.option), args.path)
    query = serve(messages, args.root, trigger={"processingTime": args.every} if args.every else None)
    while not stopped.is_set():
        if query.awaitTermination(1):  # raises the error of a failed query
            return 1
    query.stop()
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
