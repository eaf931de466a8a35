"""The hand-worked eight-row fixture (made-up trains and stations) and its stations."""

from tests.builders import announcement, coded, loc, station, station_body

D = "2026-07-14T"
N = "2026-07-15T"
Z = ".000+02:00"


def t(day, hm):
    return f"{day}{hm}{Z}" if len(hm) == 8 else f"{day}{hm}:00{Z}"


def rich(**kw):
    base = dict(FromLocation=loc("Sea"), Advertised=True, TrainOwner="OWN", TypeOfTraffic=coded("Tåg"), Canceled=False)
    base.update(kw)
    return base


ROWS = [
    announcement(1, 0, "101", "Srp", "Ankomst", t(D, "08:00"), TimeAtLocation=t(D, "07:59:30"),
                 ToLocation=loc("Y"), ProductInformation=coded("Pågatågen"), Operator="OP-A", **rich()),
    announcement(1, 1, "101", "Srp", "Avgang", t(D, "08:01"), EstimatedTimeAtLocation=t(D, "08:10"),
                 TimeAtLocation=t(D, "08:06:59"), ToLocation=loc("Y"), ProductInformation=coded("Pågatågen"),
                 Operator="OP-A", **rich()),
    announcement(1, 2, "101", "Lmm", "Avgang", t(D, "07:55"), TimeAtLocation=t(D, "07:55:20"), Canceled=False),
    announcement(1, 3, "102", "Srp", "Avgang", t(D, "09:00"), EstimatedTimeAtLocation=t(D, "09:06"),
                 ToLocation=loc("Hb", "Y"), ProductInformation=coded("ÖRESUNDSTÅG"), Operator="OP-A", **rich()),
    announcement(1, 4, "103", "Srp", "Avgang", t(D, "10:00"), ToLocation=loc("Kg"),
                 ProductInformation=coded("Nattåg"), Operator="OP-A", **rich(Canceled=True)),
    announcement(1, 5, "104", "Srp", "Avgang", t(D, "11:00"), TimeAtLocation=t(D, "11:11"), ToLocation=loc("M"),
                 Operator="X Cargo", **rich()),
    announcement(1, 6, "105", "Lmm", "Avgang", t(D, "12:00"), TimeAtLocation=t(D, "12:00"), Canceled=False),
    announcement(1, 7, "106", "Srp", "Avgang", t(N, "00:30"), TimeAtLocation=t(N, "00:40"), ToLocation=loc("Si"),
                 Operator="OP-B", **rich()),
]

STATIONS = station_body(
    [
        station("Srp", "Skurup", "POINT (13.5 55.48)"),
        station("Lmm", "Lemmeströ", "POINT (13.38 55.49)"),
        station("Y", "Ystad", "POINT EMPTY"),
        station("Si", "Simrishamn"),
        station("Hb", "Helsingborg", "POINT(12.69 56.04)"),
        station("Kg", "Closed", deleted=True),
        station("M", "Unflagged", omit_deleted=True),
    ]
)
