"""A made-up event service. It answers inside the task, so no connection is opened."""

import json
import sys

from pyspark import cloudpickle

from lanelog.sources.service import ServiceClient

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def make_echo_service(
    key: str, label: str = "", failing_month: str | None = None
) -> ServiceClient:
    """A service whose answer is one record made from the request."""

    def answer(request_body: str) -> str:
        request = json.loads(request_body)
        if request["startDateTime"][5:7] == failing_month:
            raise TimeoutError("no answer")
        return json.dumps(
            {key: [{**request, "id": label + request["startDateTime"][5:7]}]}
        )

    return ServiceClient(answer, connections=2, attempts=2, first_pause_s=0)
